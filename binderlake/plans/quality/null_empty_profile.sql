-- uses: catalog_printings, first_printings
WITH staged AS (
    SELECT 'printings' AS stage, to_json(catalog_printings) AS record, date_shape FROM catalog_printings
    UNION ALL
    SELECT 'first_per_name', to_json(first_printings), date_shape FROM first_printings
), profiled AS (
    SELECT stage,
           unnest(['name', 'color_id', 'colors', 'converted_mana_cost', 'is_funny', 'layout', 'mana_cost',
                   'mana_value', 'printings', 'sub_types', 'super_types', 'text', 'types', 'card_id', 'power',
                   'toughness', 'print_date']) AS column_name
    FROM (VALUES ('printings'), ('first_per_name')) AS stages(stage)
), cells AS (
    SELECT stage, column_name, record, date_shape, (record -> column_name)::VARCHAR AS value
    FROM profiled LEFT JOIN staged USING (stage)
)
SELECT stage, column_name, count(record) AS row_count,
       count(record) FILTER (coalesce(value, 'null') = 'null') AS null_values,
       count(*) FILTER (
           value IN ('""', '[]') OR (column_name = 'print_date' AND date_shape = 'list' AND value = '"[]"')
       ) AS empty_strings_or_lists
FROM cells
GROUP BY ALL
