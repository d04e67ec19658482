-- uses: latest_price
WITH tested AS (
    SELECT term, price::DOUBLE AS price, coalesce(contains(lower(text), lower(term)), false) AS uses_term
    FROM keyword_terms LEFT JOIN (FROM card JOIN latest_price USING (card_id)) ON true
)
SELECT term, count(*) FILTER (uses_term) AS cards, median(price) FILTER (uses_term) AS median_price,
       avg(price) FILTER (uses_term) AS mean_price, avg(price) FILTER (NOT uses_term) AS other_mean_price,
       mean_price / nullif(other_mean_price, 0) AS premium
FROM tested
GROUP BY term
