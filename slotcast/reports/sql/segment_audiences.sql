-- uses: live_seg, membership, device
SELECT
    seg_id, seg_label AS seg, count(stb_id) AS devices,
    count(*) FILTER (exclude_all_yn <> 'Y') AS willing,
    count(stb_id) / greatest((SELECT count(*) FROM device), 1) AS share
FROM live_seg LEFT JOIN membership USING (seg_id) LEFT JOIN device USING (stb_id)
GROUP BY 1, 2
