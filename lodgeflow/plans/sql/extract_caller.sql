SELECT log_file, line_no, office_id, organization, country FROM parsed
