-- uses: active_on, live_seg, live_link
SELECT
    day AS target_day, seg_id, count(slot_id) AS slots,
    count(*) FILTER (nudge_id = '14') AS timed_slots, count(DISTINCT exposure_id) AS placements
FROM (
    SELECT seg_id, strftime(DATE '2024-01-15' + unnest(range(28))::INT, '%Y%m%d') AS day
    FROM live_seg
)
LEFT JOIN (FROM active_on JOIN live_link USING (slot_id) WHERE clock = '120000') USING (day, seg_id)
GROUP BY 1, 2
