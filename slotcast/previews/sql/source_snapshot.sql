-- uses: column_profile
SELECT table_name, column_name, row_count, null_count, empty_count, distinct_count
FROM column_profile
