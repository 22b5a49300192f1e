-- uses: timed_slot
SELECT
    start_dt[:8] AS target_day,
    build_hour::INT AS build_hour,
    count(*) AS starting_slots,
    count(*) FILTER (
        NOT (start_dt = start_dt[:8] || '000000' AND coalesce(end_dt, start_dt) >= start_dt)
        AND coalesce(end_dt, start_dt) <= start_dt[:8] || printf('%02d0000', build_hour)
        AND nudge_id IS DISTINCT FROM '14'
    ) AS lost_slots
FROM (SELECT *, unnest(range(24)) AS build_hour FROM timed_slot WHERE starts <= ends)
GROUP BY 1, 2
