SELECT city_code, CAST(rank AS INTEGER) AS rank, property_id, offers FROM (
  SELECT city_code, property_id, count(*) AS offers,
         row_number() OVER (PARTITION BY city_code ORDER BY count(*) DESC, property_id ASC) AS rank
  FROM t4 WHERE city_code <> 'noCityCodeFound' AND property_id <> 'noPropertyIdFound'
  GROUP BY 1, 2
) WHERE rank <= 10
