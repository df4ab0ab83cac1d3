SELECT coalesce(e.confirmation_number, r.confirmation_number) AS confirmation_number,
       CASE WHEN r.n IS NULL THEN 'log_only' ELSE 'file_only' END AS side,
       coalesce(e.n, 0) AS event_rows, coalesce(r.n, 0) AS record_rows
FROM (SELECT confirmation_number, count(*) AS n FROM events WHERE confirmation_number <> 'NoConfirmationNumberFound' GROUP BY 1) e
FULL OUTER JOIN (SELECT confirmation_number, count(*) AS n FROM sells WHERE confirmation_number IS NOT NULL GROUP BY 1) r
  ON e.confirmation_number = r.confirmation_number
WHERE e.n IS NULL OR r.n IS NULL
