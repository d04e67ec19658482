SELECT date_trunc('week', date)::DATE AS week_start, count(*) AS sample_size, avg(price::DOUBLE) AS avg_price,
       stddev_samp(price) AS stddev_price
FROM card_price
GROUP BY ALL
HAVING sample_size >= 3
