-- uses: four_color_prices
SELECT week_start, sample_size, total / sample_size / 100 AS avg_price,
       sqrt((sample_size * squares - total * total) / (sample_size * (sample_size - 1))) / 100 AS stddev_price
FROM four_color_prices
WHERE sample_size >= 3
ORDER BY stddev_price DESC, week_start
LIMIT 1
