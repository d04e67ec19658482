-- uses: catalog_printings
SELECT date_shape AS shape,
       CASE WHEN print_day IS NOT NULL THEN 'dated'
            WHEN date_text IS NOT NULL OR date_shape = 'other' THEN 'invalid'
            ELSE 'none' END AS outcome,
       count(*) AS printing_rows, count(DISTINCT name) AS names, min(print_day) AS earliest, max(print_day) AS latest
FROM catalog_printings
GROUP BY ALL
