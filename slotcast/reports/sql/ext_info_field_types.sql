-- uses: checked_ext_info
WITH RECURSIVE node(slot_id, path, content) AS (
    SELECT slot_id, '$', ext_info FROM checked_ext_info WHERE is_json
    UNION ALL
    SELECT slot_id, node.path || step, inner_content
    FROM node, LATERAL (
        SELECT
            if(json_type(content) = 'ARRAY', '[]', '.' || coalesce(key, '')) AS step,
            arg_max(coalesce(value::VARCHAR, 'null'), id) AS inner_content
        FROM json_each(if(json_type(content) IN ('ARRAY', 'OBJECT'), content, '[]'))
        GROUP BY key
    )
),
typed AS (
    SELECT slot_id, path, CASE
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(content))
    END AS json_type
    FROM node
)
SELECT
    path, json_type, count(*) AS occurrences, count(DISTINCT slot_id) AS slots,
    count(nullif(json_type, 'null')) OVER (PARTITION BY path) > 1 AS mixed
FROM typed
GROUP BY path, json_type
