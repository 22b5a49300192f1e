WITH report AS (
    SELECT DISTINCT
        stb_id, seq,
        list_sort(list_distinct([
            item FOR item IN string_split(coalesce(seg_ids, ''), ',') IF item <> ''
        ])) AS segments,
        list_sort(list_distinct([
            item FOR item IN string_split(coalesce(exclude_menu_ids, ''), ',') IF item <> ''
        ])) AS menus,
        coalesce(exclude_all_yn = 'Y', false) AS refuses_all
    FROM stb_info
    WHERE stb_id IS NOT NULL
),
changed AS (
    SELECT *, coalesce(lag(segments) OVER reports, []) AS earlier
    FROM report
    WINDOW reports AS (PARTITION BY stb_id ORDER BY seq)
    QUALIFY (segments, menus, refuses_all)
        IS DISTINCT FROM lag((segments, menus, refuses_all)) OVER reports
)
SELECT
    stb_id, seq AS from_seq, lead(seq) OVER (PARTITION BY stb_id ORDER BY seq) AS to_seq,
    (len(segments) - len(list_intersect(segments, earlier)))::INT AS segments_added,
    (len(earlier) - len(list_intersect(segments, earlier)))::INT AS segments_removed,
    len(menus)::INT AS refused_menus, refuses_all
FROM changed
