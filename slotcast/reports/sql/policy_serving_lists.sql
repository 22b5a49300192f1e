-- uses: active, addressee
SELECT
    seg_id, stb_model, menu_id, slot_id,
    row_number() OVER (served ORDER BY slot_idx NULLS LAST, slot_id) AS list_position,
    count(*) OVER served AS list_size
FROM (
    SELECT DISTINCT
        seg_id, coalesce(model, '') AS stb_model, coalesce(menu_id, '') AS menu_id,
        slot_id, slot_idx
    FROM active JOIN addressee USING (slot_id) LEFT JOIN exposure USING (exposure_id)
)
WINDOW served AS (PARTITION BY seg_id, stb_model, menu_id)
