-- uses: catalog_printings
SELECT converted_mana_cost,
       printf('%.0f', coalesce(converted_mana_cost, 0))::INT AS result,
       count(*) AS occurrences
FROM catalog_printings
GROUP BY ALL
