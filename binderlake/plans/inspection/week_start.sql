SELECT date, date_trunc('week', date)::DATE AS result, count(*) AS occurrences
FROM card_price
GROUP BY ALL
