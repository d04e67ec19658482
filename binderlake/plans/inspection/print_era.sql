SELECT print_date,
       CASE WHEN year(print_date) < 2000 THEN 'pre-2000' WHEN year(print_date) < 2010 THEN '2000s'
            WHEN year(print_date) < 2020 THEN '2010s' WHEN year(print_date) >= 2020 THEN '2020+' END AS result,
       count(*) AS occurrences
FROM card
GROUP BY ALL
