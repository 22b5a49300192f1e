-- uses: live_seg
SELECT DISTINCT slot_id, seg_id FROM slot_seg JOIN live_seg USING (seg_id)
