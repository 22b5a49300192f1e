-- uses: history_on, history_table
SELECT
    table_name, day AS save_date,
    count(*) FILTER (clock = '120000') AS rows_before,
    count(*) FILTER (clock = '120000' AND day <> '20240115') AS rows_after
FROM (SELECT table_name, unnest(['20240114', '20240115', '20240116']) AS day FROM history_table)
LEFT JOIN history_on USING (table_name, day)
GROUP BY table_name, day
