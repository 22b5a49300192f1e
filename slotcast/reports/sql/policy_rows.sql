-- uses: active, addressee, render_slot_text, slot_display_rules
SELECT
    slot_id, seg_id, seg_label AS seg, stb_group, slot_idx, start_dt, end_dt, all_stb_mdl_yn,
    active.exposure_id, nudge_id, suggest_id, icon_id AS img_type, set_slot_cnt, text_id, txt,
    coalesce(ext_info, '[]') AS ext_info, once_yn AS specific_once_yn,
    if(nudge_id = '14', start_dt, NULL) AS specific_time, service_id AS specific_service_id,
    '/nudge/' || file_saved_name AS img_url, menu_id, floating_yn, nudge_type, type,
    model AS stb_model, btn_type AS ui_type, '20240115120000' AS nudge_date,
    '2024.01.15' AS log_time, 'v532' AS stb_ver, rules.* EXCLUDE (slot_id, exposure_id)
FROM active
LEFT JOIN exposure USING (exposure_id)
LEFT JOIN nudge USING (nudge_id)
LEFT JOIN suggest USING (suggest_id)
JOIN render_slot_text USING (slot_id)
JOIN slot_display_rules rules USING (slot_id)
JOIN addressee USING (slot_id)
