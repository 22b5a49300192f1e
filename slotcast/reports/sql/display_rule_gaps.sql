-- uses: active, slot_display_rules
-- This holds as long as no slot uses a placement with an ambiguous timing.
SELECT
    exposure_id, menu_id, count(*) AS slots,
    count(*) FILTER (slot_id IN (SELECT slot_id FROM active)) AS active_slots,
    entry[1] || '_policy' AS rule, if(entry[2], 'blank', 'dropped') AS problem
FROM (
    SELECT slot_id, exposure_id, menu_id, coalesce(menu_id, '') AS menu, unnest([
        ('zapping', slot_display_rules.exposure_id = '2', zapping_policy IS NULL),
        ('display_epg', menu = 'menu001', display_epg_policy IS NULL),
        ('display_breaktime', menu = 'menu009', display_breaktime_policy IS NULL),
        ('display_specific', menu = 'menu009', display_specific_policy IS NULL),
        ('display_general', menu NOT IN ('menu001', 'menu009'), display_general_policy IS NULL)
    ]) AS entry
    FROM slot_display_rules LEFT JOIN exposure USING (exposure_id)
)
WHERE entry[2] = entry[3]
GROUP BY 1, 2, 5, 6
