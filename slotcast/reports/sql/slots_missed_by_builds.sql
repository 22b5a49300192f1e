-- uses: timed_slot
SELECT * FROM (
    SELECT
        slot_id,
        strftime(starts, '%Y%m%d') AS first_day,
        coalesce(saved_at > opens - INTERVAL 12 HOUR, false) AS saved_late,
        starts > opens AND ends <= opens + INTERVAL 12 HOUR
            AND nudge_id IS DISTINCT FROM '14' AS ends_by_noon,
        if(saved_late, date_diff('second', opens, saved_at) + 12 * 3600, NULL) AS late_seconds
    FROM (SELECT *, starts::DATE::TIMESTAMP AS opens FROM timed_slot WHERE starts <= ends)
)
WHERE saved_late OR ends_by_noon
