SELECT regexp_extract(log_file, '-([0-9]{8})-[0-9]{2}\.log\.gz$', 1) AS day,
       CASE WHEN contains(line, 'HBTLCR') THEN 'booking'
            WHEN r.line_no IS NOT NULL AND r.is_response THEN 'response'
            WHEN r.line_no IS NOT NULL AND r.is_request THEN 'request'
            ELSE 'other' END AS kind,
       count(*) AS lines, sum(length(p.line)) AS total_chars, CAST(max(length(p.line)) AS INTEGER) AS max_chars
FROM pos p LEFT JOIN rel r USING (log_file, line_no, line)
GROUP BY 1, 2
