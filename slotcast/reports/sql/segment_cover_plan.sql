-- uses: membership, device
WITH RECURSIVE willing AS (
    SELECT stb_id, list(seg_id) AS segments
    FROM membership JOIN device USING (stb_id)
    WHERE exclude_all_yn <> 'Y'
    GROUP BY stb_id
),
pick(chosen, gain) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL
    SELECT list_append(chosen, seg_id), count(*)
    FROM (
        SELECT chosen, unnest(segments) AS seg_id
        FROM pick JOIN willing ON len(chosen) < 10 AND NOT list_has_any(segments, chosen)
    )
    GROUP BY chosen, seg_id
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, seg_id) = 1
)
SELECT
    len(chosen)::INT AS round_no, chosen[-1] AS seg_id, gain AS new_devices,
    (sum(gain) OVER (ORDER BY len(chosen)))::BIGINT AS covered,
    covered / (SELECT count(*) FROM device WHERE exclude_all_yn <> 'Y') AS covered_share
FROM pick
WHERE gain > 0
