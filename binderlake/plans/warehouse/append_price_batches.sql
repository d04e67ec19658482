SELECT date, count(*) AS row_count, count(DISTINCT card_id) AS cards, sum(price)::DECIMAL(18, 2) AS price_total,
       count(*) FILTER (printings IS NULL) AS null_printings, count(*) FILTER (printings = '') AS empty_printings
FROM card_price
GROUP BY date
