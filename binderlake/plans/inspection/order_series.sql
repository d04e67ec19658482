-- uses: price_per_day
SELECT * FROM price_per_day ORDER BY card_id, date
