WITH described AS (
    SELECT
        * EXCLUDE (apply_user_id, apply_dt),
        (SELECT list_sort(list(DISTINCT seg_id)) FROM slot_seg link
            WHERE link.slot_id = slot.slot_id AND seg_id IS NOT NULL) AS segments,
        (SELECT list_sort(list(DISTINCT stb_type)) FROM slot_stb_model link
            WHERE link.slot_id = slot.slot_id AND stb_type IS NOT NULL) AS device_groups
    FROM slot
)
SELECT unnest(ids) AS slot_id, list_min(ids) AS keeper_id, len(ids) AS copies
FROM (SELECT * EXCLUDE (slot_id), list(slot_id) AS ids FROM described GROUP BY ALL)
WHERE len(ids) > 1
