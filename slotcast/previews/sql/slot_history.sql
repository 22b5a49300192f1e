-- uses: active
SELECT '20240115' AS save_date, * FROM active
