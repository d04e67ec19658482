-- uses: priced_cards
SELECT week_start, color_amount, count(*) AS sample_size, avg(price::DOUBLE) AS avg_price,
       stddev_samp(price) AS price_volatility
FROM priced_cards
GROUP BY ALL
HAVING sample_size >= 3
