-- uses: quoted_days
SELECT mean, price AS result, count(*) AS occurrences
FROM quoted_days
GROUP BY ALL
