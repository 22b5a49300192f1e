-- uses: timed_slot
SELECT * FROM (
    SELECT slot_id, unnest([
        if(start_dt IS NULL, 'missing_start', NULL),
        if(start_dt IS NOT NULL AND starts IS NULL, 'bad_start', NULL),
        if(end_dt IS NOT NULL AND ends IS NULL, 'bad_end', NULL),
        if(ends < starts, 'ends_before_start', NULL),
        if(starts = ends AND end_dt IS NULL AND coalesce(nudge_id, '') <> '14', 'instant_only', NULL)
    ]) AS problem, start_dt, end_dt, apply_user_id
    FROM timed_slot
)
WHERE problem IS NOT NULL
