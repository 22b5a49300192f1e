-- uses: device, live_seg
SELECT DISTINCT stb_id, seg_id
FROM (SELECT stb_id, unnest(seg_ids) AS item FROM device)
JOIN live_seg ON item = seg_id::VARCHAR
