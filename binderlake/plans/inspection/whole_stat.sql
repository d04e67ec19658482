-- uses: whole_stats
SELECT stat, whole AS result, count(*) AS occurrences
FROM (SELECT unnest([power, toughness]) AS stat FROM card) LEFT JOIN whole_stats USING (stat)
GROUP BY ALL
