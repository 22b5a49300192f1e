-- uses: active, addressee, decode_slot_payloads
SELECT
    slot_id, status AS reason, count(*) AS lost_rows, apply_user_id, text_id, manual_text, ext_info
FROM active JOIN addressee USING (slot_id) JOIN decode_slot_payloads USING (slot_id)
WHERE status <> 'ok'
GROUP BY ALL
