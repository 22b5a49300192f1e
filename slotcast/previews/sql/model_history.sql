-- uses: active
SELECT '20240115' AS save_date, slot_id, stb_type
FROM slot_stb_model SEMI JOIN active USING (slot_id)
