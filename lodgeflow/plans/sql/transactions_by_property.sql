SELECT chain_code, property_city, property_code,
       count(*) FILTER (WHERE transaction_type = 'sell   ') AS sells,
       count(*) FILTER (WHERE transaction_type = 'cancel ') AS cancels,
       count(*) FILTER (WHERE transaction_type = 'modify ') AS modifies,
       count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('sell   ', 'cancel ', 'modify ')) AS others
FROM records GROUP BY 1, 2, 3
