-- uses: catalog_printings, first_printings, current_prices
SELECT name, count(*) AS priced_printings, min(price) AS min_price, max(price) AS max_price,
       first(uuid ORDER BY price, uuid) AS cheapest_id,
       max(price) FILTER (uuid = first_printings.card_id) AS first_price
FROM (SELECT DISTINCT name, card_id AS uuid FROM catalog_printings)
JOIN current_prices USING (uuid)
JOIN first_printings USING (name)
GROUP BY name
