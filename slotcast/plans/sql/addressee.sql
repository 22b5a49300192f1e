-- uses: live_seg
-- The rows that each slot fans out to whenever it is active.
SELECT slot_id, seg_id, seg_label, stb_type AS stb_group, model
FROM slot_seg
JOIN live_seg USING (seg_id)
LEFT JOIN slot_stb_model USING (slot_id)
LEFT JOIN stb_model USING (stb_type)
