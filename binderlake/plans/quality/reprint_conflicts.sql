-- uses: catalog_printings
WITH fields AS (
    SELECT name, place, to_json(catalog_printings) AS record,
           unnest(['text', 'power', 'toughness', 'mana_cost', 'converted_mana_cost', 'types', 'color_id']) AS field
    FROM catalog_printings
    WHERE name IS NOT NULL
), compared AS (
    SELECT name, field, coalesce((record -> field)::VARCHAR, 'null') AS value,
           first_value(value) OVER (PARTITION BY name, field ORDER BY place) AS kept_value
    FROM fields
)
SELECT name, field, count(DISTINCT value) AS distinct_values, count(*) AS printing_rows,
       count(*) FILTER (value <> kept_value) AS differing_rows
FROM compared
GROUP BY ALL
HAVING distinct_values > 1
