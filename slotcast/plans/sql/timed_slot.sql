-- Every slot with its three times parsed. A time is real if it prints back as the same text.
SELECT * EXCLUDE (times), times[1] AS starts, times[2] AS ends, times[3] AS saved_at
FROM (
    SELECT *, [
        CASE WHEN strftime(try_strptime(raw, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = raw
            AND length(raw) = 14 AND raw >= '0001' THEN try_strptime(raw, '%Y%m%d%H%M%S') END
        FOR raw IN [start_dt, coalesce(end_dt, start_dt), apply_dt]
    ] AS times
    FROM slot
)
