SELECT log_file, line_no, checkin_date, checkin_dow, checkout_date, checkout_dow FROM parsed
