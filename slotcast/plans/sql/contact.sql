-- uses: active, live_link, membership, device
-- Every pair of an active slot and a device that it targets.
SELECT
    slot_id, stb_id, menu_id, slot_idx,
    exclude_all_yn <> 'Y' AND list_contains(exclude_menu_ids, menu_id) IS NOT TRUE AS accepts
FROM (
    SELECT DISTINCT slot_id, stb_id
    FROM active JOIN live_link USING (slot_id) JOIN membership USING (seg_id)
)
JOIN slot USING (slot_id)
JOIN device USING (stb_id)
LEFT JOIN exposure USING (exposure_id)
