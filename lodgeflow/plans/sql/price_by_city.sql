SELECT city_code, currency_code, count(*) AS offers, count(amount) AS priced,
       count(*) FILTER (price IS NOT NULL AND amount IS NULL) AS too_large,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM (
  SELECT
    CASE WHEN regexp_matches(frag, 'HotelCityCode="[A-Z]{3}"') THEN regexp_extract(frag, 'HotelCityCode="([A-Z]{3})"', 1) ELSE 'noCityCodeFound' END AS city_code,
    CASE WHEN regexp_matches(frag, 'CurrencyCode="[A-Z]{3}"') THEN regexp_extract(frag, 'CurrencyCode="([A-Z]{3})"', 1) ELSE 'noCurrencyFound' END AS currency_code,
    CASE WHEN regexp_matches(frag, 'AmountAfterTax="[0-9]+(\.[0-9]+)?"')
         THEN regexp_extract(frag, 'AmountAfterTax="([0-9]+(\.[0-9]+)?)"', 1) END AS price,
         TRY_CAST(price AS DECIMAL(28, 6)) AS amount
  FROM hotel_frags
)
GROUP BY 1, 2
