SELECT seg_id, 'seg_' || seg_id || '_' || seg_name AS seg_label
FROM seg
WHERE del_yn = 'N' AND use_yn = 'Y'
