-- Amounts are rounded as cents, where a half is exact and printf takes it to the even side.
-- uses: four_color_prices, peak_week
SELECT (row_number() OVER (ORDER BY abs(cents * sample_size - total) DESC, price DESC, card_id, date))::INT AS position,
       week_start, date AS price_date, card_id, name, price,
       (printf('%.0f', total / sample_size)::BIGINT * 0.01)::DECIMAL(10, 2) AS week_avg_price,
       (printf('%.0f', sqrt((sample_size * squares - total * total) / (sample_size * (sample_size - 1))))::BIGINT
            * 0.01)::DECIMAL(10, 2) AS week_stddev_price,
       sample_size,
       (printf('%.0f', abs(cents * sample_size - total) / sample_size)::BIGINT * 0.01)::DECIMAL(10, 2) AS abs_deviation
FROM four_color_prices SEMI JOIN peak_week USING (week_start)
QUALIFY position <= 25
