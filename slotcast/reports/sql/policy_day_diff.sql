-- uses: active_on, addressee
SELECT
    slot_id, seg_id, coalesce(stb_group, '') AS stb_group, coalesce(model, '') AS stb_model,
    if(min(day) = '20240115', 'added', 'removed') AS change, count(*) AS copies
FROM active_on JOIN addressee USING (slot_id)
WHERE day IN ('20240114', '20240115') AND clock = '120000'
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT day) = 1
