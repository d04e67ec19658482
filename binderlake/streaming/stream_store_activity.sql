-- uses: judged_quotes
WITH windowed AS (
    SELECT store, price, (epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS delay,
           to_timestamp((floor(epoch_us(quoted_at) / 900e6) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM judged_quotes
    WHERE store IS NOT NULL AND quoted_at IS NOT NULL
)
SELECT store, window_start, count(*) AS quotes,
       count(*) FILTER (NOT coalesce(isfinite(price) AND price > 0, false)) AS bad_prices,
       count(*) FILTER (delay > 600) AS late_quotes, max(delay) AS max_delay
FROM windowed
GROUP BY ALL
