SELECT dcx_id, seq_nb FROM single_keys
