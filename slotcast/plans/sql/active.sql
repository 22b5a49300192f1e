-- uses: active_on
SELECT * EXCLUDE (day, clock) FROM active_on WHERE day = '20240115' AND clock = '120000'
