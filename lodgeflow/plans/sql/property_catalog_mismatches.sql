SELECT o.property_id, o.chain_code, h.chain_code AS catalog_chain, o.city_code, h.city_code AS catalog_city,
       count(*) AS offer_rows
FROM (SELECT property_id, chain_code, city_code FROM t3 UNION ALL SELECT property_id, chain_code, city_code FROM t4) o
JOIN hotel_properties h ON o.property_id = h.property_id
WHERE o.chain_code <> h.chain_code OR o.city_code <> h.city_code
GROUP BY 1, 2, 3, 4, 5
