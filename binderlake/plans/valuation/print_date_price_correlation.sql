-- uses: price_by_era_and_cmc
WITH ranks AS (
    SELECT cmc,
           rank() OVER (PARTITION BY cmc ORDER BY print_date) + count(*) OVER (PARTITION BY cmc, print_date) / 2 AS x,
           rank() OVER (PARTITION BY cmc ORDER BY price) + count(*) OVER (PARTITION BY cmc, price) / 2 AS y
    FROM price_by_era_and_cmc
)
SELECT cmc, count(*) AS cards,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranks
GROUP BY cmc
