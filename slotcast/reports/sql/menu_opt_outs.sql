-- uses: membership, device
SELECT
    seg_id, menu_id, count(*) AS devices,
    count(*) FILTER (exclude_all_yn = 'Y' OR list_contains(exclude_menu_ids, menu_id)) AS refusing,
    refusing / devices AS refusal_rate
FROM (
    SELECT *, unnest((SELECT list_distinct(list(menu_id)) FROM exposure)) AS menu_id
    FROM membership JOIN device USING (stb_id)
)
GROUP BY 1, 2
