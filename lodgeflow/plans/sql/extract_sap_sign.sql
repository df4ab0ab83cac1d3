SELECT log_file, line_no, sap_name, sap_type, sap_product, sign_value FROM parsed
