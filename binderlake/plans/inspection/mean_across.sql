-- uses: quoted_days
SELECT cardmarket, tcgplayer, manapool, cardkingdom, mean AS result, count(*) AS occurrences
FROM quoted_days
GROUP BY ALL
