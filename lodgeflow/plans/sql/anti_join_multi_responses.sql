SELECT log_file, line_no, dcx_id, seq_nb FROM classes WHERE NOT is_single_rs
