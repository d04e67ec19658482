-- uses: card_wide
WITH points AS (
    SELECT unnest([CASE WHEN types ILIKE '%creature%' THEN 'Creature' ELSE 'Non-Creature' END, 'All']) AS card_class,
           year(print_date) AS x, length(text) AS y
    FROM card_wide
    WHERE print_date IS NOT NULL AND text IS NOT NULL
)
SELECT card_class, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE corr(y, x) ^ 2 END AS r2
FROM points
GROUP BY card_class
