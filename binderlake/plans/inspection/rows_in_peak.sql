-- uses: peak_week
SELECT week_start, card_id, date, price, sample_size, avg_price, stddev_price
FROM card_price JOIN peak_week ON date BETWEEN week_start AND week_start + 6
