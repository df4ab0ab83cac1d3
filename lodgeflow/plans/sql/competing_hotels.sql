, listed AS (
  SELECT DISTINCT log_file, line_no, property_id FROM hotel_rows WHERE property_id NOT IN ('noPropertyIdFound', '')
), shared AS (
  SELECT a.property_id, b.property_id AS competitor_id, count(*) AS shared_lists
  FROM listed a JOIN listed b USING (log_file, line_no) WHERE a.property_id <> b.property_id GROUP BY ALL
)
SELECT property_id, rank, competitor_id, shared_lists FROM (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY shared_lists DESC, competitor_id) AS rank FROM shared
) WHERE rank <= 10
