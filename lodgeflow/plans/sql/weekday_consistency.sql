SELECT count(*) AS stays,
       count(*) FILTER (WHERE ci IS NULL OR co IS NULL) AS invalid_dates,
       count(*) FILTER (WHERE ci IS NOT NULL AND checkin_dow <> strftime(ci, '%a')) AS checkin_mismatch,
       count(*) FILTER (WHERE co IS NOT NULL AND checkout_dow <> strftime(co, '%a')) AS checkout_mismatch
FROM (
  SELECT checkin_dow, checkout_dow,
    CASE WHEN regexp_matches(checkin_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(checkin_date AS DATE) END AS ci,
    CASE WHEN regexp_matches(checkout_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(checkout_date AS DATE) END AS co
  FROM (SELECT DISTINCT dcx_id, seq_nb, checkin_date, checkin_dow, checkout_date, checkout_dow FROM (
          SELECT dcx_id, seq_nb, checkin_date, checkin_dow, checkout_date, checkout_dow FROM t3
          UNION ALL SELECT dcx_id, seq_nb, checkin_date, checkin_dow, checkout_date, checkout_dow FROM t4))
)
