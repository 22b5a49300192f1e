SELECT
    slot_id,
    if(text_id IS NULL, 'manual', 'template') AS origin,
    if(
        text_id IS NULL,
        manual_text.replace('ㅴacc_colorㅴ', accent).replace('ㅴbase_colorㅴ', base),
        to_json([
            format('<span style="color:{}">{}</span>', base, front_text)
                || format('<span style="color:{}"><b>', accent),
            format('</b></span><span style="color:{}">{}</span>', base, back_text)
        ])::VARCHAR
    ) AS txt
FROM (
    SELECT
        *,
        (SELECT max(value) FILTER (name = 'base_color') FROM system_setting) AS base,
        (SELECT max(value) FILTER (name = 'acc_color') FROM system_setting) AS accent
    FROM slot LEFT JOIN nudge_text USING (text_id)
)
