-- uses: segment_overlap
SELECT seg_a, seg_b, devices_a, devices_b, jaccard AS similarity
FROM segment_overlap
WHERE jaccard >= 0.5
