-- uses: device
SELECT stb_id, exclude_all_yn, '2024.01.14.120000' AS service_day, seg_ids, exclude_menu_ids
FROM device
