-- uses: contact
SELECT stb_id, menu_id, slots[1] AS first_slot, slots[2] AS second_slot, slots[3] AS third_slot
FROM (
    SELECT stb_id, menu_id, list(slot_id ORDER BY slot_idx NULLS LAST, slot_id) AS slots
    FROM contact
    WHERE accepts AND menu_id IS NOT NULL
    GROUP BY stb_id, menu_id
)
