-- uses: timed_slot, live_link
SELECT slot_id, seg_id, exposure_id, slot_idx, starts, ends
FROM timed_slot JOIN live_link USING (slot_id)
WHERE starts <= ends
