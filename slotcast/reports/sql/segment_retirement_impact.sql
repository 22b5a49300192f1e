-- uses: active, live_seg, live_link, membership
WITH holder AS (
    SELECT seg_id, 'slot' AS kind, count(*) OVER (PARTITION BY slot_id) = 1 AS sole
    FROM live_link JOIN active USING (slot_id)
    UNION ALL
    SELECT seg_id, 'device', count(*) OVER (PARTITION BY stb_id) = 1 FROM membership
)
SELECT
    seg_id,
    count(*) FILTER (kind = 'slot') AS slots,
    count(*) FILTER (kind = 'slot' AND sole) AS sole_slots,
    count(*) FILTER (kind = 'device') AS devices,
    count(*) FILTER (kind = 'device' AND sole) AS sole_devices
FROM live_seg LEFT JOIN holder USING (seg_id)
GROUP BY seg_id
