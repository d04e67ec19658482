-- uses: day_pairs
WITH sums AS (
    SELECT color_amount, date, count(price_before) AS matched_cards,
           sum(price) FILTER (price_before IS NOT NULL) AS total, sum(price_before) AS total_before
    FROM day_pairs
    GROUP BY ALL
)
SELECT color_amount, date, matched_cards,
       CASE WHEN total > 0 AND total_before > 0 THEN total::DOUBLE / total_before ELSE 1 END AS link,
       100 * product(link) OVER (PARTITION BY color_amount ORDER BY date) AS index_value
FROM sums
