-- uses: price_per_day
WITH runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY card_id, price ORDER BY date))::INT AS run FROM price_per_day
)
SELECT card_id, min(date) AS valid_from, max(date) AS valid_to, count(*)::INT AS days, price,
       max(date) = max(max(date)) OVER (PARTITION BY card_id) AS is_current
FROM runs
GROUP BY card_id, price, run
