-- uses: document_on
SELECT slot_id, if(documents_before = 0, 'added', 'removed') AS change, * EXCLUDE (slot_id)
FROM (
    SELECT
        slot_id,
        count(*) FILTER (day = '20240114') AS documents_before,
        count(*) FILTER (day = '20240115') AS documents_after
    FROM document_on
    WHERE clock = '120000'
    GROUP BY slot_id
)
WHERE documents_before <> documents_after
