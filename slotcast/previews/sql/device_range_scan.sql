SELECT
    range_no::INT AS range_no, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq,
    count(DISTINCT stb_id) AS devices
FROM (
    SELECT *, min(wide) OVER () AS low, max(wide) OVER () AS high,
        (wide - low) * 16 // (high - low + 1) AS range_no
    FROM (SELECT *, seq::HUGEINT AS wide FROM stb_info)
)
GROUP BY 1
