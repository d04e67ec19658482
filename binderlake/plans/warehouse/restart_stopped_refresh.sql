-- uses: accepted_cards, accepted_prices
SELECT 'stopped' AS phase, 'card_price' AS table_name, count(*) AS row_count, count(DISTINCT card_id) AS cards,
       sum(price)::DECIMAL(18, 2) AS price_total
FROM card_price
UNION ALL SELECT 'stopped', 'card', count(*), count(DISTINCT card_id), NULL FROM card
UNION ALL SELECT 'stopped', 'card_types', count(*), count(DISTINCT card_id), NULL FROM card_types
UNION ALL SELECT 'stopped', 'card_mana', count(*), count(DISTINCT card_id), NULL FROM card_mana
UNION ALL
SELECT 'finished', 'card_price', count(*), count(DISTINCT card_id), sum(price)::DECIMAL(18, 2) FROM accepted_prices
UNION ALL
SELECT 'finished', unnest(['card', 'card_types', 'card_mana']), count(*), count(DISTINCT card_id), NULL
FROM accepted_cards
