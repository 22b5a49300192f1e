-- uses: active, addressee
SELECT
    grouping(menu_id, nudge_type, stb_group)::INT AS rolled_up, menu_id, nudge_type, stb_group,
    count(*) AS row_count, count(DISTINCT slot_id) AS slots, count(DISTINCT seg_id) AS segments
FROM active
JOIN addressee USING (slot_id)
LEFT JOIN exposure USING (exposure_id)
LEFT JOIN nudge USING (nudge_id)
GROUP BY CUBE (menu_id, nudge_type, stb_group)
HAVING count(*) > 0
