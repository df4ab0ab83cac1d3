SELECT log_file, line_no, dcx_id, seq_nb FROM parsed WHERE is_request AND NOT is_single
