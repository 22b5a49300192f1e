-- uses: active
SELECT slot_id, all_stb_mdl_yn, stb_type AS stb_group, model AS stb_model
FROM active LEFT JOIN slot_stb_model USING (slot_id) LEFT JOIN stb_model USING (stb_type)
