SELECT log_file, line_no, pfx_tag, CAST(pfx_colons AS INTEGER) AS pfx_colons, simple_info, dcx_id, seq_nb FROM parsed
