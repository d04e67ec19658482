-- All columns of each name's first printing.
-- uses: catalog_printings
SELECT *, count(*) OVER (PARTITION BY name) AS printing_rows
FROM catalog_printings
QUALIFY row_number() OVER (PARTITION BY name ORDER BY place) = 1
