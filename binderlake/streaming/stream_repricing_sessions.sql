-- uses: usable_quotes
WITH pauses AS (
    SELECT *, epoch_us(quoted_at) - lag(epoch_us(quoted_at)) OVER (PARTITION BY uuid ORDER BY quoted_at) AS pause
    FROM usable_quotes
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY uuid ORDER BY quoted_at) AS session FROM pauses
)
SELECT uuid, min(quoted_at) AS first_at, max(quoted_at) AS last_at, count(*) AS quotes,
       count(DISTINCT store)::INT AS stores, min(price) AS min_price, max(price) AS max_price
FROM numbered
GROUP BY uuid, session
