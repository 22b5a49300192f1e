-- uses: active, slot_device_models
SELECT
    slot_id, apply_user_id, count(linked.slot_id)::INT AS linked_models,
    list(stb_model ORDER BY stb_model) FILTER (linked.slot_id IS NULL) AS missed_models
FROM (
    SELECT *, unnest((SELECT list_distinct(list(model)) FROM stb_model)) AS stb_model
    FROM active
    WHERE all_stb_mdl_yn = 'Y'
)
LEFT JOIN (SELECT DISTINCT slot_id, stb_model FROM slot_device_models) linked
    USING (slot_id, stb_model)
GROUP BY 1, 2
HAVING count(linked.slot_id) < count(*)
