WITH dated AS (
    SELECT year(print_date)::INT AS year, text, count(*) OVER (PARTITION BY year(print_date)) AS printed
    FROM card
    WHERE print_date IS NOT NULL
)
SELECT term, year, count(*) AS cards, count(*) / printed AS share, min(year) OVER (PARTITION BY term) AS first_year
FROM dated JOIN keyword_terms ON contains(lower(text), lower(term))
GROUP BY term, year, printed
