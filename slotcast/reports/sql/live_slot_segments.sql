-- uses: active, live_seg
SELECT slot_id, seg_id, seg_label AS seg
FROM active JOIN slot_seg USING (slot_id) JOIN live_seg USING (seg_id)
