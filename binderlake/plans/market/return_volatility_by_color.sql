-- uses: day_pairs
SELECT date_trunc('week', date)::DATE AS week_start, color_amount, count(*) AS sample_size,
       avg(ln(price::DOUBLE / price_before)) AS mean_return,
       stddev_samp(ln(price::DOUBLE / price_before)) AS return_volatility
FROM day_pairs
WHERE price > 0 AND price_before > 0
GROUP BY ALL
HAVING sample_size >= 3
