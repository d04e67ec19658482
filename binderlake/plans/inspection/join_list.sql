-- uses: catalog_printings
SELECT sub_types,
       array_to_string([coalesce(item, 'None') FOR item IN sub_types], ', ') AS result,
       count(*) AS occurrences
FROM catalog_printings
GROUP BY ALL
