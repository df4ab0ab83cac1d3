SELECT log_file, line_no, line FROM parsed WHERE is_single
