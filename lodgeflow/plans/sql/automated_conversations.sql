, asked AS (
  SELECT dcx_id, CASE WHEN generate_time <> '1970-01-01 12:00:00' THEN epoch(try_cast(generate_time AS TIMESTAMP)) END AS second
  FROM parsed WHERE is_request AND dcx_id NOT IN ('noDCXid', 'not0_1_3')
), gaps AS (
  SELECT dcx_id, second - lag(second) OVER (PARTITION BY dcx_id ORDER BY second) AS gap FROM asked WHERE second IS NOT NULL
), medians AS (
  SELECT dcx_id, median(gap) AS median_gap_seconds FROM gaps WHERE gap IS NOT NULL GROUP BY dcx_id
), counts AS (
  SELECT dcx_id, count(*) AS requests, ln(count(*)) AS x FROM asked GROUP BY dcx_id
), middle AS (
  SELECT median(x) AS m FROM counts
), spread AS (
  SELECT median(abs(x - m)) AS d FROM counts, middle
)
SELECT dcx_id, requests, median_gap_seconds, CASE WHEN d > 0 THEN (x - m) / (1.4826 * d) END AS score,
       coalesce(CASE WHEN d > 0 THEN (x - m) / (1.4826 * d) END > 3.5, false) AS automated
FROM counts LEFT JOIN medians USING (dcx_id), middle, spread
