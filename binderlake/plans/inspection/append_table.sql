SELECT count(*) AS rows_written, count(*) AS row_count, count(DISTINCT card_id) AS cards,
       sum(price)::DECIMAL(18, 2) AS price_total
FROM card_price
