-- uses: membership
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY seg_id) AS devices FROM membership)
SELECT
    a.seg_id AS seg_a, b.seg_id AS seg_b, a.devices AS devices_a, b.devices AS devices_b,
    count(*) AS shared, count(*) / (a.devices + b.devices - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.stb_id = b.stb_id AND a.seg_id < b.seg_id
GROUP BY 1, 2, 3, 4
