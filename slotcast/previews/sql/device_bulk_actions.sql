-- uses: device_profile_export
SELECT stb_id AS doc_id, 'index-nudge-stb-info-2024.01.14.120000' AS index_name, *
FROM device_profile_export
