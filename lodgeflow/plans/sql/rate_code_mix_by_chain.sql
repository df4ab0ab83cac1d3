SELECT chain_code, rate_code, count(*) AS offer_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY chain_code) AS share
FROM t3 GROUP BY 1, 2
