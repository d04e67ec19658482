SELECT print_date, strftime(print_date, '%Y-%m-%dT00:00:00Z') AS result, count(*) AS occurrences
FROM card
GROUP BY ALL
