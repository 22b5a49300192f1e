-- uses: history_on, history_table
SELECT
    table_name,
    count(*) FILTER (day = '20240115' AND clock = '120000') AS deleted,
    count(*) FILTER (day = '20240115' AND clock = '210000') AS inserted,
    count(*) FILTER (day = '20240114' AND clock = '120000') AS untouched
FROM history_table LEFT JOIN history_on USING (table_name)
GROUP BY table_name
