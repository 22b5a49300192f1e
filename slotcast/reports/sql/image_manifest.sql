-- uses: active
SELECT *, if(active_slots > 0, 'serve', if(later_slots > 0, 'upcoming', 'unused')) AS state
FROM (
    SELECT
        '/nudge/' || file_saved_name AS img_url,
        count(*) AS slots,
        count(*) FILTER (slot_id IN (SELECT slot_id FROM active)) AS active_slots,
        count(*) FILTER (start_dt > '20240115235959') AS later_slots
    FROM slot
    WHERE file_saved_name IS NOT NULL
    GROUP BY 1
)
