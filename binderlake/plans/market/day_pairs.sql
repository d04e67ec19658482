-- Each known card's daily price beside that of the calendar day before, if there is one.
-- uses: price_per_day, color_groups
SELECT color_amount, today.date, today.price, day_before.price AS price_before
FROM price_per_day today
JOIN color_groups USING (card_id)
LEFT JOIN price_per_day day_before ON today.card_id = day_before.card_id AND today.date = day_before.date + 1
