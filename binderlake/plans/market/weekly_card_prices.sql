SELECT card_id, date_trunc('week', date)::DATE AS week_start, count(*) AS sample_size,
       avg(price::DOUBLE) AS avg_price, stddev_samp(price) AS stddev_price,
       min(price) AS low_price, max(price) AS high_price,
       first(price ORDER BY date, price DESC) AS open_price, last(price ORDER BY date, price) AS close_price
FROM card_price
GROUP BY ALL
HAVING sample_size >= 3
