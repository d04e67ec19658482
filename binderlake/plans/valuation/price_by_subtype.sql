-- uses: latest_price
WITH items AS (
    SELECT DISTINCT card_id, price, trim(unnest(string_split(sub_types, ',')), ' ') AS sub_type
    FROM card_types JOIN latest_price USING (card_id)
)
SELECT sub_type, count(*) AS cards, median(price::DECIMAL(9, 3))::DECIMAL(9, 3) AS median_price,
       max(price) AS max_price, first(card_id ORDER BY price DESC, card_id) AS top_card_id,
       (rank() OVER (ORDER BY median_price DESC))::INT AS price_rank
FROM items
WHERE sub_type <> ''
GROUP BY sub_type
