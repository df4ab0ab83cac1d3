SELECT city_code, count(*) AS stays, avg(nights) AS avg_nights, CAST(min(nights) AS INTEGER) AS min_nights,
       CAST(max(nights) AS INTEGER) AS max_nights
FROM (
  SELECT city_code, datediff('day', TRY_CAST(checkin_date AS DATE), TRY_CAST(checkout_date AS DATE)) AS nights
  FROM (SELECT DISTINCT dcx_id, seq_nb, city_code, checkin_date, checkout_date FROM (
          SELECT dcx_id, seq_nb, city_code, checkin_date, checkout_date FROM t3
          UNION ALL SELECT dcx_id, seq_nb, city_code, checkin_date, checkout_date FROM t4))
  WHERE city_code <> 'noCityCodeFound'
    AND regexp_matches(checkin_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(checkin_date AS DATE) IS NOT NULL
    AND regexp_matches(checkout_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(checkout_date AS DATE) IS NOT NULL
) GROUP BY 1
