SELECT log_file, line_no, city_code, property_id, chain_code FROM parsed
