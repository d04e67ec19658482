SELECT colors, coalesce(nullif(colors, ''), 'Colorless') AS result, count(*) AS occurrences
FROM card_mana
GROUP BY ALL
