SELECT card_id, last(price ORDER BY date, price) AS price, max(date) AS price_date FROM card_price GROUP BY card_id
