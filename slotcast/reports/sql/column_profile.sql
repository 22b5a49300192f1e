WITH profiled AS (
    SELECT 'slot' AS table_name, to_json(slot) AS cells FROM slot
    UNION ALL SELECT 'slot_seg', to_json(slot_seg) FROM slot_seg
    UNION ALL SELECT 'slot_stb_model', to_json(slot_stb_model) FROM slot_stb_model
    UNION ALL SELECT 'seg', to_json(seg) FROM seg
    UNION ALL SELECT 'nudge_text', to_json(nudge_text) FROM nudge_text
    UNION ALL SELECT 'stb_info', to_json(stb_info) FROM stb_info
    UNION ALL SELECT 'stb_model', to_json(stb_model) FROM stb_model
    UNION ALL SELECT 'exposure', to_json(exposure) FROM exposure
    UNION ALL SELECT 'exposure_slot_attr', to_json(exposure_slot_attr) FROM exposure_slot_attr
    UNION ALL SELECT 'nudge', to_json(nudge) FROM nudge
    UNION ALL SELECT 'suggest', to_json(suggest) FROM suggest
    UNION ALL SELECT 'system_setting', to_json(system_setting) FROM system_setting
),
counted AS (
    SELECT table_name, column_name, cells ->> column_name AS value, count(cells) AS held
    FROM information_schema.columns LEFT JOIN profiled USING (table_name)
    WHERE table_name IN (
        'slot', 'slot_seg', 'slot_stb_model', 'seg', 'nudge_text', 'stb_info', 'stb_model',
        'exposure', 'exposure_slot_attr', 'nudge', 'suggest', 'system_setting'
    )
    GROUP BY 1, 2, 3
)
SELECT
    table_name, column_name, sum(held)::BIGINT AS row_count,
    sum(if(value IS NULL, held, 0))::BIGINT AS null_count,
    sum(if(value = '', held, 0))::BIGINT AS empty_count,
    count(value) AS distinct_count,
    sum(if(regexp_matches(value, '^[[:space:]]|[[:space:]]$'), held, 0))::BIGINT AS padded_count,
    max(length(value)) AS max_length,
    first(value ORDER BY held DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(held) FILTER (value IS NOT NULL) AS top_count
FROM counted
GROUP BY 1, 2
