-- uses: booking
SELECT
    seg_id, exposure_id, count(*) AS slots, max(running) AS peak,
    strftime(first(starts ORDER BY running DESC, starts), '%Y%m%d%H%M%S') AS peak_at
FROM (
    SELECT seg_id, exposure_id, own.slot_id, own.starts, count(*) AS running
    FROM booking own JOIN booking other USING (seg_id, exposure_id)
    WHERE own.starts BETWEEN other.starts AND other.ends
    GROUP BY ALL
)
GROUP BY seg_id, exposure_id
