SELECT year(print_date)::INT AS year, length(text)::INT AS result, count(*) AS occurrences
FROM card
GROUP BY ALL
