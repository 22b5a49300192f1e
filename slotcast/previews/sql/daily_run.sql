-- uses: active, addressee, decode_slot_payloads, history_on, history_table
WITH built AS (
    SELECT status
    FROM active JOIN addressee USING (slot_id) JOIN decode_slot_payloads USING (slot_id)
)
SELECT 'selected' AS metric, count(*) AS row_count FROM built
UNION ALL SELECT 'rejected', count(*) FROM built WHERE status <> 'ok'
UNION ALL SELECT 'published', count(*) FROM built WHERE status = 'ok'
UNION ALL SELECT table_name || '_deleted', 0 FROM history_table
UNION ALL
SELECT table_name || '_inserted', count(*) FILTER (
    day = '20240115' AND clock = '120000' AND EXISTS (FROM built WHERE status = 'ok')
)
FROM history_table LEFT JOIN history_on USING (table_name)
GROUP BY table_name
