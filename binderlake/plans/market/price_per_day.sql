-- Each card's highest stored price of each day.
SELECT card_id, date, max(price) AS price FROM card_price GROUP BY ALL
