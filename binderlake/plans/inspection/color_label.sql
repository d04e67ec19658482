-- uses: color_groups
SELECT color_count, color_amount AS result, count(*) AS occurrences
FROM color_groups
GROUP BY ALL
