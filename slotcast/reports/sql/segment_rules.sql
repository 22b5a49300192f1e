-- uses: membership, device
WITH frequent AS (
    SELECT *, (SELECT count(*) FROM device) AS total, count(*) OVER (PARTITION BY seg_id) AS size
    FROM membership
    QUALIFY size * 200 >= (SELECT count(*) FROM device)
),
premise AS (
    SELECT *, count(*) OVER (PARTITION BY segments) AS holders
    FROM (
        SELECT stb_id, [seg_id] AS segments FROM frequent
        UNION ALL
        SELECT stb_id, [a.seg_id, b.seg_id]
        FROM frequent a JOIN frequent b USING (stb_id) WHERE a.seg_id < b.seg_id
    )
)
SELECT
    array_to_string(segments, ',') AS if_segs, seg_id AS then_seg, count(*) AS devices,
    count(*) / holders AS confidence, count(*) / holders * total / size AS lift
FROM premise JOIN frequent USING (stb_id)
WHERE NOT list_contains(segments, seg_id)
GROUP BY segments, seg_id, holders, total, size
HAVING count(*) * 200 >= total AND count(*) * 2 >= holders
