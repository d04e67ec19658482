-- uses: accepted_prices
WITH stored AS (
    FROM card_price
    QUALIFY row_number() OVER (PARTITION BY card_id, date ORDER BY price DESC, printings DESC NULLS LAST) = 1
)
SELECT card_id, date, coalesce(incoming.price, stored.price) AS price,
       CASE WHEN incoming.price IS NULL THEN stored.printings ELSE incoming.printings END AS printings,
       stored.price AS old_price,
       CASE WHEN stored.price IS NULL THEN 'inserted'
            WHEN incoming.price IS NULL THEN 'kept'
            WHEN stored.price = incoming.price AND stored.printings IS NOT DISTINCT FROM incoming.printings
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored FULL JOIN accepted_prices AS incoming USING (card_id, date)
