-- uses: active_on, addressee
SELECT
    day AS save_date, seg_id, count(DISTINCT slot_id) AS slots, count(DISTINCT model) AS models,
    count(*) AS row_count
FROM active_on JOIN addressee USING (slot_id)
WHERE day BETWEEN '20240108' AND '20240114' AND clock = '120000'
GROUP BY day, seg_id
