SELECT log_file, count(*) AS table_rows, count(DISTINCT line_no) AS positions,
       count(*) - count(DISTINCT line_no) AS reshipped_rows,
       count(DISTINCT line_no) - count(DISTINCT line) AS repeated_texts
FROM fe_log_lines GROUP BY 1
