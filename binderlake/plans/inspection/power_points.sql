-- uses: scored_creatures
SELECT power, toughness, keyword_points::INT AS keyword_points,
       power_points AS result,
       count(*) AS occurrences
FROM scored_creatures
GROUP BY ALL
