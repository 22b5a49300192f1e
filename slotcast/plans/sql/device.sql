SELECT
    stb_id,
    seq,
    coalesce(string_split(seg_ids, ','), []) AS seg_ids,
    coalesce(string_split(exclude_menu_ids, ','), []) AS exclude_menu_ids,
    coalesce(exclude_all_yn, 'N') AS exclude_all_yn
FROM stb_info
WHERE stb_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stb_id ORDER BY seq DESC) = 1
