SELECT h.property_id, coalesce(s.n, 0) AS shopped, coalesce(b.n, 0) AS booked,
       CASE WHEN coalesce(b.n, 0) > 0 THEN coalesce(s.n, 0) / b.n END AS look_to_book
FROM hotel_properties h
LEFT JOIN (SELECT property_id, count(*) AS n FROM (SELECT DISTINCT property_id, dcx_id, seq_nb FROM t3
           UNION SELECT DISTINCT property_id, dcx_id, seq_nb FROM t4) GROUP BY 1) s ON s.property_id = h.property_id
LEFT JOIN (SELECT h2.property_id, count(*) AS n FROM t5 JOIN hotel_properties h2
           ON t5.chain_code = h2.chain_code AND t5.property_city = h2.city_code AND t5.property_code = h2.property_code
           GROUP BY 1) b ON b.property_id = h.property_id
WHERE coalesce(s.n, 0) > 0 OR coalesce(b.n, 0) > 0
