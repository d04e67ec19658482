-- uses: stream_daily_prices, upsert_card_prices, accepted_cards
WITH feed AS (
    SELECT uuid AS card_id, date, TRY_CAST(price AS DECIMAL(8, 2)) AS feed_price
    FROM stream_daily_prices
    WHERE price < 1000000 AND uuid IN (SELECT card_id FROM card UNION SELECT card_id FROM accepted_cards)
), latest AS (
    SELECT card_id, printings AS latest_printings
    FROM upsert_card_prices
    QUALIFY date = max(date) OVER (PARTITION BY card_id)
)
SELECT card_id, date, coalesce(price, feed_price) AS price,
       CASE WHEN action IS NULL THEN latest_printings ELSE printings END AS printings,
       CASE WHEN action IS NULL THEN 'feed' WHEN action = 'kept' THEN 'stored' ELSE 'dump' END AS source,
       feed_price
FROM upsert_card_prices FULL JOIN feed USING (card_id, date) LEFT JOIN latest USING (card_id)
