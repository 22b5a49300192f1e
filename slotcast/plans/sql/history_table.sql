SELECT unnest(['slot_hist', 'slot_seg_hist', 'slot_stb_model_hist']) AS table_name
