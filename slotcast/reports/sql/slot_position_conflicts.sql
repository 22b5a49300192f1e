-- uses: rivalry
SELECT slot_id, seg_id, exposure_id, slot_idx, count(*) AS rivals FROM rivalry GROUP BY ALL
