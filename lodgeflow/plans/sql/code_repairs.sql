, used AS (
  SELECT 'hotel' AS kind, property_id AS code FROM t3
  UNION ALL SELECT 'hotel', property_id FROM t4
  UNION ALL SELECT 'hotel', chain_code || property_city || property_code FROM records
  UNION ALL SELECT 'office', office_id FROM parsed
  UNION ALL SELECT 'office', office_id FROM records
), catalog AS (
  SELECT 'hotel' AS kind, property_id AS code FROM hotel_properties UNION SELECT 'office', office_id FROM travel_offices
), unknown AS (
  SELECT kind, code, count(*) AS uses FROM used
  WHERE code NOT IN ('', 'noPropertyIdFound', 'noOfficeIdFound') AND (kind, code) NOT IN (SELECT (kind, code) FROM catalog)
  GROUP BY ALL
)
SELECT u.kind, u.code, c.code AS suggestion, u.uses
FROM unknown u LEFT JOIN catalog c ON u.kind = c.kind AND (
  levenshtein(lower(u.code), lower(c.code)) <= 1
  OR (u.kind = 'hotel' AND length(u.code) = length(c.code) AND lower(substr(u.code, 3)) = lower(substr(c.code, 3)))
)
