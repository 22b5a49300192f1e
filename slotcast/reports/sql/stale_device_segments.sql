-- uses: device, live_seg
SELECT
    item,
    CASE
        WHEN seg_id IS NOT NULL THEN if(del_yn = 'Y', 'deleted', 'disabled')
        ELSE if(regexp_full_match(item, '[1-9][0-9]*'), 'unknown', 'malformed')
    END AS reason,
    count(DISTINCT stb_id) AS devices
FROM (SELECT stb_id, unnest(seg_ids) AS item FROM device)
LEFT JOIN seg ON item = seg_id::VARCHAR
WHERE item NOT IN (SELECT seg_id::VARCHAR FROM live_seg)
GROUP BY ALL
