-- The kept cards with the columns of all three card tables.
-- uses: kept_cards
SELECT card_id, name, coalesce(is_funny, false) AS is_funny, layout, text, print_day AS print_date, power, toughness,
       array_to_string([coalesce(item, 'None') FOR item IN sub_types], ', ') AS sub_types,
       array_to_string([coalesce(item, 'None') FOR item IN types], ', ') AS types,
       array_to_string([coalesce(item, 'None') FOR item IN super_types], ', ') AS super_types,
       left(array_to_string([coalesce(item, 'None') FOR item IN color_id], ','), 10) AS color_id,
       left(array_to_string([coalesce(item, 'None') FOR item IN colors], ','), 20) AS colors,
       printf('%.0f', coalesce(converted_mana_cost, 0))::INT AS cmc,
       left(coalesce(mana_cost, ''), 20) AS mana_cost,
       printf('%.0f', coalesce(mana_value, 0))::INT AS mana_value
FROM kept_cards
