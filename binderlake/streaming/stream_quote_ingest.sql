-- uses: judged_quotes
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, outcome, count(*) AS quotes,
       count(DISTINCT uuid) AS cards
FROM judged_quotes
GROUP BY ALL
