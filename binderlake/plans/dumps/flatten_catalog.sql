-- uses: catalog_printings
SELECT * EXCLUDE (date_shape, date_text, print_day, place) FROM catalog_printings
