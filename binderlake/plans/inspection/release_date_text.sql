-- uses: catalog_printings
SELECT date_shape AS shape,
       CASE WHEN date_shape = 'other' THEN print_date ELSE date_text END AS result,
       count(*) AS occurrences
FROM catalog_printings
GROUP BY ALL
