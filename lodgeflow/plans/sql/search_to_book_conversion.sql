SELECT office_id, CAST(d AS DATE) AS day, count(*) AS conversations,
       count(*) FILTER (WHERE last_booking >= first_search) AS booked,
       CAST(count(*) FILTER (WHERE last_booking >= first_search) AS DOUBLE) / count(*) AS conversion
FROM (
  SELECT office_id, substr(generate_time, 1, 10) AS d, dcx_id, min(generate_time) AS first_search
  FROM parsed
  WHERE is_request AND dcx_id NOT IN ('noDCXid', 'not0_1_3') AND generate_time <> '1970-01-01 12:00:00'
    AND regexp_matches(generate_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND TRY_STRPTIME(generate_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2, 3
) s
LEFT JOIN (
  SELECT dcx_id, max(generate_time) AS last_booking
  FROM parsed
  WHERE is_booking AND dcx_id NOT IN ('noDCXid', 'not0_1_3') AND generate_time <> '1970-01-01 12:00:00'
    AND regexp_matches(generate_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND TRY_STRPTIME(generate_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1
) b USING (dcx_id)
GROUP BY 1, 2
