-- uses: accepted_cards, accepted_prices
SELECT accepted_cards.*, coalesce(price_rows, 0) AS price_rows, price_total, last_date, printings
FROM accepted_cards
LEFT JOIN (
    SELECT card_id, count(*) AS price_rows, sum(price)::DECIMAL(18, 2) AS price_total, max(date) AS last_date,
           max(printings) AS printings
    FROM accepted_prices
    GROUP BY card_id
) USING (card_id)
