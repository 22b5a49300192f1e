-- uses: active_on
WITH today AS (
    SELECT day AS save_date, slot_id, coalesce(exposure_id, '') AS exposure_id
    FROM active_on WHERE clock = '120000'
),
yesterday AS (
    SELECT * REPLACE (strftime(strptime(save_date, '%Y%m%d')::DATE + 1, '%Y%m%d') AS save_date)
    FROM today
)
SELECT
    save_date, exposure_id,
    count(*) FILTER (yesterday.slot_id IS NULL) AS entered,
    count(*) FILTER (yesterday.slot_id = today.slot_id) AS stayed,
    count(*) FILTER (today.slot_id IS NULL) AS dropped
FROM today FULL JOIN yesterday USING (save_date, slot_id, exposure_id)
WHERE save_date LIKE '202401%'
GROUP BY 1, 2
