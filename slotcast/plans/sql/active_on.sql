-- Every slot with each day and build clock at which it is active.
SELECT day, clock, slot.*
FROM (
    SELECT
        strftime(range, '%Y%m%d') AS day, unnest(['060000', '120000', '180000', '210000']) AS clock
    FROM range(DATE '2023-12-31', DATE '2024-02-12', INTERVAL 1 DAY)
)
JOIN slot ON CASE
    WHEN start_dt <= day || '000000' AND coalesce(end_dt, start_dt) >= day || '000000' THEN true
    WHEN start_dt < day || '000000' OR start_dt > day || '235959' OR start_dt IS NULL THEN false
    ELSE coalesce(end_dt, start_dt) > day || clock OR nudge_id = '14'
END
