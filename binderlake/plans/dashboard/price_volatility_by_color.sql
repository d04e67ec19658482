-- uses: priced_cards
SELECT week_start, color_amount, stddev_samp(price) AS price_volatility, count(*) AS sample_size
FROM priced_cards
GROUP BY ALL
HAVING sample_size >= 3
