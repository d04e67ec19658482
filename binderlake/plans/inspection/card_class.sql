SELECT types,
       CASE WHEN types ILIKE '%creature%' THEN 'Creature' ELSE 'Non-Creature' END AS result,
       count(*) AS occurrences
FROM card_types
GROUP BY ALL
