-- uses: active, addressee, live_seg
SELECT *, CASE
    WHEN segment_links = 0 THEN 'no_segment'
    WHEN live_links = 0 THEN 'no_live_segment'
    ELSE 'selected'
END AS outcome
FROM (
    SELECT
        slot_id,
        (SELECT count(*) FROM slot_seg WHERE slot_id = active.slot_id) AS segment_links,
        (SELECT count(*) FROM slot_seg JOIN live_seg USING (seg_id)
            WHERE slot_id = active.slot_id) AS live_links,
        (SELECT count(*) FROM addressee WHERE slot_id = active.slot_id) AS row_count,
        (SELECT count(*) - count(DISTINCT (seg_id, stb_group, model)) FROM addressee
            WHERE slot_id = active.slot_id) AS redundant_rows
    FROM active
)
