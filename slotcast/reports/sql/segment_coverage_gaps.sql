-- uses: booking, live_seg
-- A gap opens at the month's start or just after a period, provided nothing covers that second.
WITH opening AS (
    SELECT seg_id, TIMESTAMP '2024-01-01' AS opens FROM live_seg
    UNION
    SELECT seg_id, ends + INTERVAL 1 SECOND FROM booking
),
gap AS (
    SELECT
        seg_id, opens, least(TIMESTAMP '2024-02-01', min(starts) FILTER (starts > opens)) AS closes
    FROM opening LEFT JOIN booking USING (seg_id)
    WHERE opens >= TIMESTAMP '2024-01-01' AND opens < TIMESTAMP '2024-02-01'
    GROUP BY seg_id, opens
    HAVING count(*) FILTER (opens BETWEEN starts AND ends) = 0
)
SELECT
    seg_id,
    strftime(opens, '%Y%m%d%H%M%S') AS gap_start,
    strftime(closes - INTERVAL 1 SECOND, '%Y%m%d%H%M%S') AS gap_end,
    date_diff('second', opens, closes) AS gap_seconds
FROM gap
