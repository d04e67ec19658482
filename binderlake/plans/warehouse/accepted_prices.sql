-- The prices that a refresh stores.
-- uses: accepted_cards, card_price_table
SELECT card_id, TRY_CAST(price AS DECIMAL(8, 2)) AS price, date, printings
FROM card_price_table
WHERE abs(price) < 1000000 AND card_id IN (SELECT card_id FROM accepted_cards)
