-- DuckDB also reads NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT
    slot_id,
    ext_info,
    json_valid(ext_info) AND NOT regexp_matches(
        regexp_replace(ext_info, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) AS is_json
FROM slot
