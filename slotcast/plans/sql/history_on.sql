-- uses: active_on
SELECT 'slot_hist' AS table_name, day, clock, slot_id FROM active_on
UNION ALL
SELECT 'slot_seg_hist', day, clock, slot_id FROM active_on JOIN slot_seg USING (slot_id)
UNION ALL
SELECT 'slot_stb_model_hist', day, clock, slot_id FROM active_on JOIN slot_stb_model USING (slot_id)
