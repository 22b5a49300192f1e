-- uses: document_on
SELECT stb_ver, log_time, slot_id, day || clock AS nudge_date, count(*) AS documents
FROM (
    VALUES
        ('v532', '2024.01.14', '20240114', '120000'),
        ('v531', '2024.01.15', '20240115', '120000'),
        ('v532', '2024.01.15', '20240115', '180000')
) surviving(stb_ver, log_time, day, clock)
JOIN document_on USING (day, clock)
GROUP BY ALL
