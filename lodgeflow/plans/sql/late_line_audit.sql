SELECT log_file, count(*) AS lines, count(line_time) AS timed_lines,
       count(*) FILTER (WHERE line_time < file_hour) AS late_lines,
       CAST(max(CASE WHEN line_time < file_hour THEN epoch(file_hour) - epoch(line_time) END) AS BIGINT) AS max_late_seconds
FROM (
  SELECT log_file,
         strptime(regexp_extract(log_file, '-([0-9]{8}-[0-9]{2})\.log\.gz$', 1), '%Y%m%d-%H') AS file_hour,
         CASE WHEN t <> '1970-01-01 12:00:00' AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') END AS line_time
  FROM (SELECT log_file, line_no,
          CASE WHEN regexp_matches(line, '[0-9]{4}/[0-9]{2}/[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN replace(regexp_extract(line, '[0-9]{4}/[0-9]{2}/[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}', 0), '/', '-')
               ELSE '1970-01-01 12:00:00' END AS t
        FROM pos)
) GROUP BY 1
