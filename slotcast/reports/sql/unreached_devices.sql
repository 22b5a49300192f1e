-- uses: device, membership, device_message_load
SELECT stb_id, CASE
    WHEN exclude_all_yn = 'Y' THEN 'refuses_all'
    WHEN stb_id NOT IN (SELECT stb_id FROM membership) THEN 'no_segment'
    WHEN targeted = 0 THEN 'no_slot'
    ELSE 'menus_refused'
END AS reason
FROM device JOIN device_message_load USING (stb_id)
WHERE accepted = 0
