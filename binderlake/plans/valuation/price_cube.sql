-- uses: price_by_characteristic
SELECT colors, cmc_bucket, card_class, count(*) AS cards, sum(price)::DECIMAL(18, 2) AS total_price,
       avg(price::DOUBLE) AS mean_price, median(price::DOUBLE) AS median_price
FROM price_by_characteristic
GROUP BY CUBE (colors, cmc_bucket, card_class)
HAVING count(*) > 0
