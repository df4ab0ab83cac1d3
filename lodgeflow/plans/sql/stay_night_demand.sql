SELECT city_code, CAST(night AS DATE) AS night, count(*) AS searches
FROM (
  SELECT city_code, unnest(generate_series(CAST(TRY_CAST(checkin_date AS DATE) AS TIMESTAMP),
                                           CAST(TRY_CAST(checkout_date AS DATE) AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
  FROM (SELECT DISTINCT dcx_id, seq_nb, city_code, checkin_date, checkout_date FROM (
          SELECT dcx_id, seq_nb, city_code, checkin_date, checkout_date FROM t3
          UNION ALL SELECT dcx_id, seq_nb, city_code, checkin_date, checkout_date FROM t4))
  WHERE city_code <> 'noCityCodeFound'
    AND regexp_matches(checkin_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(checkin_date AS DATE) IS NOT NULL
    AND regexp_matches(checkout_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(checkout_date AS DATE) IS NOT NULL
) GROUP BY 1, 2
