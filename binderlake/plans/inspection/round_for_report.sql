SELECT cents_sum, sample_size,
       (printf('%.0f', cents_sum / sample_size)::BIGINT * 0.01)::DECIMAL(10, 2) AS result,
       count(*) AS occurrences
FROM (
    SELECT (sum(price) * 100)::BIGINT AS cents_sum, count(*) AS sample_size
    FROM card_price
    GROUP BY card_id, date_trunc('week', date)
)
GROUP BY ALL
