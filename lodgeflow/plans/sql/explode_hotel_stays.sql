SELECT log_file, line_no, CAST(fragment_no AS INTEGER) AS fragment_no, city_code, property_id, chain_code FROM hotel_rows
