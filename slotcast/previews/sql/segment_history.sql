-- uses: active
SELECT '20240115' AS save_date, slot_id, seg_id FROM slot_seg SEMI JOIN active USING (slot_id)
