SELECT log_file, line_no, is_request, is_response, is_booking, dcx_id, seq_nb, generate_time, office_id,
       organization, country, sap_name, sap_type, sap_product, sign_value, guest_count, checkin_date,
       checkin_dow, checkout_date, checkout_dow, city_code, property_id, chain_code, booking_chain,
       confirmation_number
FROM parsed
