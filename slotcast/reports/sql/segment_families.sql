-- uses: approx_similar_segments, segment_audiences
WITH RECURSIVE neighbour AS (
    SELECT unnest([seg_a, seg_b]) AS seg_id, unnest([seg_b, seg_a]) AS other_id
    FROM approx_similar_segments
),
reached(seg_id, origin) AS (
    SELECT seg_id, seg_id FROM segment_audiences
    UNION
    SELECT other_id, origin FROM reached JOIN neighbour USING (seg_id)
)
SELECT
    seg_id, devices, family_id, count(*) OVER kin AS family_size,
    first_value(seg_id) OVER (kin ORDER BY devices DESC, seg_id) AS keeper_id
FROM (SELECT seg_id, min(origin) AS family_id FROM reached GROUP BY seg_id)
JOIN segment_audiences USING (seg_id)
WINDOW kin AS (PARTITION BY family_id)
