-- uses: rivalry, timed_slot
WITH RECURSIVE reached(slot_id, origin) AS (
    SELECT slot_id, slot_id FROM rivalry GROUP BY slot_id HAVING slot_id < min(rival_id)
    UNION
    SELECT rival_id, origin FROM reached JOIN rivalry USING (slot_id) WHERE rival_id > origin
)
SELECT
    slot_id, group_id, count(*) OVER together AS group_size,
    strftime(min(starts) OVER together, '%Y%m%d%H%M%S') AS group_start,
    strftime(max(ends) OVER together, '%Y%m%d%H%M%S') AS group_end
FROM (SELECT slot_id, min(origin) AS group_id FROM reached GROUP BY slot_id)
JOIN timed_slot USING (slot_id)
WINDOW together AS (PARTITION BY group_id)
