-- uses: booking
SELECT own.*, other.slot_id AS rival_id
FROM booking own JOIN booking other USING (seg_id, exposure_id, slot_idx)
WHERE own.slot_id <> other.slot_id AND own.starts <= other.ends AND other.starts <= own.ends
