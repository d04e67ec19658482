SELECT cmc,
       CASE WHEN cmc <= 2 THEN '0-2' WHEN cmc <= 4 THEN '3-4' WHEN cmc <= 6 THEN '5-6' ELSE '7+' END AS result,
       count(*) AS occurrences
FROM card_mana
GROUP BY ALL
