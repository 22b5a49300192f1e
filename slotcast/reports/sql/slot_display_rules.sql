SELECT
    slot_id,
    slot.exposure_id,
    guide.try_cnt || ',' || guide.time_cnt AS zapping_policy,
    guide.show_time AS display_epg_policy,
    pause.show_time || ',' || pause.roll_time AS display_breaktime_policy,
    timed.show_time AS display_specific_policy,
    other.show_time || ',' || other.roll_time AS display_general_policy
FROM slot
LEFT JOIN (FROM exposure_slot_attr WHERE (exposure_id, nudge_id) = ('2', '2')) guide
    USING (exposure_id)
LEFT JOIN (FROM exposure_slot_attr WHERE (exposure_id, nudge_id) = ('1', '1')) pause
    USING (exposure_id)
LEFT JOIN (FROM exposure_slot_attr WHERE (exposure_id, nudge_id) = ('1', '14')) timed
    USING (exposure_id)
LEFT JOIN (FROM exposure_slot_attr WHERE exposure_id NOT IN ('1', '2')) other USING (exposure_id)
