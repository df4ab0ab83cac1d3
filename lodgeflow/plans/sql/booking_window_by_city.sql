SELECT city_code, count(*) AS searches, avg(lead) AS avg_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days
FROM (
  SELECT city_code, datediff('day', CAST(substr(generate_time, 1, 10) AS DATE), TRY_CAST(checkin_date AS DATE)) AS lead
  FROM (SELECT DISTINCT dcx_id, seq_nb, city_code, checkin_date, generate_time FROM (
          SELECT dcx_id, seq_nb, city_code, checkin_date, generate_time FROM t3
          UNION ALL SELECT dcx_id, seq_nb, city_code, checkin_date, generate_time FROM t4))
  WHERE city_code <> 'noCityCodeFound'
    AND regexp_matches(checkin_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(checkin_date AS DATE) IS NOT NULL
    AND generate_time <> '1970-01-01 12:00:00'
    AND regexp_matches(generate_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND TRY_STRPTIME(generate_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
) GROUP BY 1
