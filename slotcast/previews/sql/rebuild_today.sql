-- uses: document_on
SELECT
    '2024.01.15.180000' AS version, slot_id, seg_id, coalesce(stb_group, '') AS stb_group,
    coalesce(model, '') AS stb_model, '20240115180000' AS nudge_date, '2024.01.15' AS log_time,
    (
        SELECT count(*) FROM active_on SEMI JOIN document_on USING (day, clock)
        WHERE day = '20240115' AND clock = '120000'
    ) AS history_slots
FROM document_on
WHERE day = '20240115' AND clock = '180000'
