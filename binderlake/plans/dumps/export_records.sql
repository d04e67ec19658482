-- uses: first_printings
WITH requested AS (
    SELECT *,
           list_transform([color_id, colors, printings, sub_types, super_types, types], lambda items:
               '[' || array_to_string([coalesce(chr(39) || item || chr(39), 'None') FOR item IN items], ', ') || ']'
           ) AS lists
    FROM first_printings
    WHERE name IN (SELECT name FROM card_requests)
), fields AS (
    SELECT name,
           unnest(range(1, 18))::INT AS field_pos,
           unnest(['name', 'color_id', 'colors', 'converted_mana_cost', 'is_funny', 'layout', 'mana_cost',
                   'mana_value', 'printings', 'sub_types', 'super_types', 'text', 'types', 'card_id', 'power',
                   'toughness', 'print_date']) AS column_name,
           unnest([name, lists[1], lists[2], converted_mana_cost::VARCHAR,
                   CASE is_funny WHEN true THEN 'True' WHEN false THEN 'False' END, layout, mana_cost,
                   mana_value::VARCHAR, lists[3], lists[4], lists[5], text, lists[6], card_id, power,
                   toughness, print_day::VARCHAR]) AS value
    FROM requested
)
SELECT name, field_pos, column_name, column_name || ': ' || coalesce(value, 'None') AS line FROM fields
