-- uses: timed_slot
SELECT
    slot_id, service_id, start_dt[:8] AS target_day, start_dt AS specific_time,
    row_number() OVER channel AS turn,
    date_diff('second', lag(starts) OVER channel, starts) AS gap_seconds
FROM timed_slot
WHERE nudge_id = '14' AND service_id IS NOT NULL AND starts IS NOT NULL
WINDOW channel AS (PARTITION BY service_id, start_dt[:8] ORDER BY starts, slot_id)
