SELECT price, TRY_CAST(price::VARCHAR AS DECIMAL(8, 2)) AS result, count(*) AS occurrences
FROM quote_feed
GROUP BY ALL
