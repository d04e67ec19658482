WITH closes AS (
    SELECT card_id, date_trunc('week', date)::DATE AS week_start, last(price ORDER BY date, price) AS price
    FROM card_price
    GROUP BY ALL
), moves AS (
    SELECT this.week_start, CASE WHEN this.price > prior.price THEN 'up' ELSE 'down' END AS direction,
           this.card_id, prior.price AS previous_close, this.price AS close_price,
           (abs(this.price - prior.price) * 100)::HUGEINT * 1e20::HUGEINT // (prior.price * 100)::HUGEINT AS size
    FROM closes this JOIN closes prior ON this.card_id = prior.card_id AND this.week_start = prior.week_start + 7
    WHERE this.price > 0 AND prior.price > 0 AND this.price <> prior.price
)
SELECT week_start, direction,
       (row_number() OVER (PARTITION BY week_start, direction ORDER BY size DESC, card_id))::INT AS position,
       card_id, name, previous_close, close_price, close_price::DOUBLE / previous_close - 1 AS growth
FROM moves JOIN card USING (card_id)
QUALIFY position <= 25
