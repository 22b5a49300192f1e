WITH used AS (
    SELECT 'slot.text_id' AS relation, text_id::VARCHAR AS value,
        text_id IN (SELECT text_id FROM nudge_text) AS found FROM slot
    UNION ALL SELECT 'slot.exposure_id', exposure_id,
        exposure_id IN (SELECT exposure_id FROM exposure) FROM slot
    UNION ALL SELECT 'slot.nudge_id', nudge_id,
        nudge_id IN (SELECT nudge_id FROM nudge) FROM slot
    UNION ALL SELECT 'slot.suggest_id', suggest_id::VARCHAR,
        suggest_id IN (SELECT suggest_id FROM suggest) FROM slot
    UNION ALL SELECT 'slot_seg.slot_id', slot_id::VARCHAR,
        slot_id IN (SELECT slot_id FROM slot) FROM slot_seg
    UNION ALL SELECT 'slot_seg.seg_id', seg_id::VARCHAR,
        seg_id IN (SELECT seg_id FROM seg) FROM slot_seg
    UNION ALL SELECT 'slot_stb_model.slot_id', slot_id::VARCHAR,
        slot_id IN (SELECT slot_id FROM slot) FROM slot_stb_model
    UNION ALL SELECT 'slot_stb_model.stb_type', stb_type,
        stb_type IN (SELECT stb_type FROM stb_model) FROM slot_stb_model
)
SELECT
    relation,
    count(used.relation) AS row_count,
    count(used.relation) - count(value) AS null_rows,
    count(value) FILTER (found IS NOT TRUE) AS dangling_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS dangling_values
FROM (
    SELECT unnest([
        'slot.text_id', 'slot.exposure_id', 'slot.nudge_id', 'slot.suggest_id',
        'slot_seg.slot_id', 'slot_seg.seg_id', 'slot_stb_model.slot_id', 'slot_stb_model.stb_type'
    ]) AS relation
)
LEFT JOIN used USING (relation)
GROUP BY 1
