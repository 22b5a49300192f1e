-- uses: active_on, addressee, decode_slot_payloads
SELECT day, clock, slot_id, seg_id, stb_group, model
FROM active_on
JOIN addressee USING (slot_id)
JOIN decode_slot_payloads USING (slot_id)
WHERE status = 'ok'
