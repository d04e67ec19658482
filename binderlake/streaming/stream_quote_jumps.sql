-- uses: usable_quotes
SELECT *, CASE WHEN price > previous_price THEN 'up' ELSE 'down' END AS direction
FROM (
    SELECT quote_id, uuid, store, path, price,
           lag(price) OVER (PARTITION BY uuid, store, path ORDER BY received_at, quote_id) AS previous_price
    FROM usable_quotes
)
WHERE price >= 2 * previous_price OR price <= previous_price / 2
