-- uses: catalog_printings
SELECT mana_cost, left(coalesce(mana_cost, ''), 20) AS result, count(*) AS occurrences
FROM catalog_printings
GROUP BY ALL
