-- The price rows of the known four-color cards, each with the statistics of its week.
-- uses: priced_cards
SELECT week_start, date, card_id, name, price, (price * 100)::HUGEINT AS cents,
       count(*) OVER week AS sample_size, sum(cents) OVER week AS total, sum(cents * cents) OVER week AS squares
FROM priced_cards JOIN card USING (card_id)
WHERE color_amount = '4 colors'
WINDOW week AS (PARTITION BY week_start)
