, timed AS (
  SELECT dcx_id, property_id, generate_time FROM parsed
  WHERE is_single AND dcx_id NOT IN ('noDCXid', 'not0_1_3') AND property_id NOT IN ('noPropertyIdFound', '')
    AND generate_time <> '1970-01-01 12:00:00' AND try_cast(generate_time AS TIMESTAMP) IS NOT NULL
), listings AS (
  SELECT dcx_id, seq_nb, property_id, min(generate_time) AS listed_at FROM t4
  WHERE dcx_id NOT IN ('noDCXid', 'not0_1_3') AND property_id NOT IN ('noPropertyIdFound', '')
    AND generate_time <> '1970-01-01 12:00:00' AND try_cast(generate_time AS TIMESTAMP) IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT property_id, EXISTS (
    SELECT 1 FROM timed t WHERE t.dcx_id = l.dcx_id AND t.property_id = l.property_id AND t.generate_time >= l.listed_at
  ) AS followed FROM listings l
)
SELECT property_id, count(*) AS listings, count_if(followed)::BIGINT AS followed_up, count_if(followed) / count(*) AS follow_up_rate
FROM marked GROUP BY property_id
