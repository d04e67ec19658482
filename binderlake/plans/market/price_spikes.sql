-- uses: price_per_day
WITH compared AS (
    SELECT card_id, date, price, (median(price::DECIMAL(9, 3)) OVER history)::DECIMAL(9, 3) AS baseline,
           (count(*) OVER history)::INT AS history_days
    FROM price_per_day
    WINDOW history AS (
        PARTITION BY card_id ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, CASE WHEN price > baseline THEN 'up' ELSE 'down' END AS direction
FROM compared
WHERE history_days >= 7 AND baseline > 0 AND (price > 2 * baseline OR 2 * price < baseline)
