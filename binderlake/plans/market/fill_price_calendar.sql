-- uses: price_per_day
WITH calendar AS (
    SELECT card_id, unnest(generate_series(min(date), (SELECT max(date) FROM card_price), INTERVAL 1 DAY))::DATE AS day
    FROM card_price
    GROUP BY card_id
)
SELECT calendar.card_id, day AS date, price, (day - known.date)::INT AS age_days
FROM calendar ASOF JOIN price_per_day known ON calendar.card_id = known.card_id AND day >= known.date
