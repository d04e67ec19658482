-- uses: catalog_printings, current_prices
SELECT set_code, count(*) AS cards, count(price) AS priced_cards, sum(price)::DECIMAL(28, 2) AS total_price,
       max(price) AS top_price, first(uuid ORDER BY price DESC NULLS LAST, uuid) AS top_card_id
FROM (SELECT DISTINCT set_code, card_id FROM catalog_printings WHERE card_id IS NOT NULL)
LEFT JOIN current_prices ON card_id = uuid
GROUP BY set_code
