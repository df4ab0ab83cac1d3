SELECT log_file, line_no, p.line FROM classes JOIN parsed p USING (log_file, line_no) WHERE NOT is_single_rs AND classes.hotel_gate
