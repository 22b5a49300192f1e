-- uses: render_slot_text
SELECT slot_id, token, text_id, apply_user_id, count(*) AS occurrences
FROM (
    SELECT slot_id, unnest(regexp_extract_all(txt, 'ㅴ[^ㅴ"''<>]{0,40}ㅴ|ㅴ[\w-]*')) AS token
    FROM render_slot_text
)
JOIN slot USING (slot_id)
GROUP BY ALL
