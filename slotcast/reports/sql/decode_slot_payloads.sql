-- uses: render_slot_text, checked_ext_info
WITH tokenized AS (
    SELECT slot_id, [
        token FOR token IN regexp_extract_all(
            txt,
            '(?s)"(?:[^"\\\r\n]|\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
            || '|''(?:[^''\\\r\n]|\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4})*''|.'
        ) IF token NOT IN (' ', chr(9), chr(10), chr(13))
    ] AS tokens
    FROM render_slot_text
),
decoded AS (
    SELECT
        slot_id,
        regexp_full_match(
            array_to_string([
                CASE WHEN length(token) > 1 THEN 's' WHEN token = 's' THEN '?' ELSE token END
                FOR token IN tokens
            ], ''),
            '\[(s(,s)*,?)?\]'
        ) AS is_list,
        [
            json_extract_string('"' || coalesce(array_to_string([
                CASE
                    WHEN piece = '\''' THEN ''''
                    WHEN piece[1] = '\' THEN piece
                    ELSE (to_json(piece)::VARCHAR)[2:-2]
                END
                FOR piece IN regexp_extract_all(token[2:-2], '\\.|[^\\]+')
            ], ''), '') || '"', '$')
            FOR token IN tokens IF length(token) > 1
        ] AS items
    FROM tokenized
)
SELECT
    slot_id,
    CASE WHEN NOT is_json THEN 'bad_ext_info' WHEN is_list THEN 'ok' ELSE 'bad_txt' END AS status,
    if(is_list, items, NULL) AS txt,
    CASE
        WHEN ext_info IS NULL THEN 'array'
        WHEN NOT is_json THEN NULL
        WHEN json_type(ext_info) = 'VARCHAR' THEN 'string'
        WHEN json_type(ext_info) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(ext_info))
    END AS ext_kind
FROM decoded JOIN checked_ext_info USING (slot_id)
