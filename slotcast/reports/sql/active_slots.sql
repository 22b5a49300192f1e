SELECT * FROM (
    SELECT
        slot_id, start_dt, end_dt,
        start_dt <= '20240115000000' AND last_dt >= '20240115000000' AS at_midnight,
        on_day AND last_dt > '20240115120000' AS starts_on_day,
        on_day AND coalesce(nudge_id = '14', false) AS timed_on_day
    FROM (
        SELECT
            *, coalesce(end_dt, start_dt) AS last_dt,
            start_dt BETWEEN '20240115000000' AND '20240115235959' AS on_day
        FROM slot
    )
)
WHERE at_midnight OR starts_on_day OR timed_on_day
