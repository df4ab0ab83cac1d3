, answers AS (
  SELECT p.property_id, p.checkin_date, p.checkout_date, p.generate_time, p.log_file, p.line_no,
         row_number() OVER (PARTITION BY p.property_id, p.checkin_date, p.checkout_date
                            ORDER BY p.generate_time DESC, p.log_file DESC, p.line_no DESC) AS age
  FROM parsed p JOIN classes c USING (log_file, line_no)
  WHERE c.is_single_rs AND p.property_id NOT IN ('', 'noPropertyIdFound')
    AND p.generate_time <> '1970-01-01 12:00:00' AND TRY_CAST(p.generate_time AS TIMESTAMP) IS NOT NULL
    AND TRY_CAST(p.checkin_date AS DATE) IS NOT NULL AND TRY_CAST(p.checkout_date AS DATE) IS NOT NULL
), sold AS (
  SELECT a.property_id, a.checkin_date, a.checkout_date, r.room_type, r.rate_code,
         nullif(regexp_extract(f.frag, 'CurrencyCode="([A-Z]{3})"', 1), '') AS currency,
         TRY_CAST(nullif(regexp_extract(f.frag, 'AmountAfterTax="([0-9]+(?:\.[0-9]+)?)"', 1), '') AS DOUBLE) AS price,
         a.generate_time AS seen_at
  FROM answers a JOIN room_frags f USING (log_file, line_no) JOIN room_rows r USING (log_file, line_no, fragment_no)
  WHERE a.age = 1 AND contains(f.frag, 'AvailabilityStatus="AvailableForSale"')
)
SELECT property_id, checkin_date, checkout_date, room_type, rate_code, currency, min(price) AS price, any_value(seen_at) AS seen_at
FROM sold GROUP BY 1, 2, 3, 4, 5, 6
