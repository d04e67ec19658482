-- uses: dated_creatures
SELECT *, power + toughness + keyword_points AS power_points,
       CASE WHEN print_date < DATE '2020-01-01' THEN 'pre-2020' ELSE 'post-2020' END AS era
FROM (
    SELECT *, (SELECT count(*) FROM keyword_terms WHERE contains(lower(text), lower(term))) AS keyword_points
    FROM dated_creatures
)
