-- uses: scored_creatures
WITH compared AS (
    SELECT cmc, year(print_date)::INT AS year, power_points,
           avg(power_points) OVER earlier AS earlier_mean, max(power_points) OVER earlier AS record
    FROM scored_creatures
    WINDOW earlier AS (PARTITION BY cmc ORDER BY year(print_date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT cmc, year, count(*) AS creatures, avg(power_points) AS mean_points, max(power_points) AS max_points,
       max(earlier_mean) AS earlier_mean, count(*) FILTER (power_points > record) AS record_breakers
FROM compared
GROUP BY cmc, year
