-- uses: color_groups
SELECT color_id, color_count AS result, count(*) AS occurrences
FROM color_groups
GROUP BY ALL
