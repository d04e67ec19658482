-- uses: first_printings, daily_prices
SELECT name, color_id, colors, converted_mana_cost, coalesce(is_funny, false) AS is_funny, layout, mana_cost,
       mana_value, printings, sub_types, super_types, text, types, card_id, power, toughness,
       strftime(print_day, '%Y-%m-%dT00:00:00Z') AS print_date, daily_prices.*
FROM first_printings JOIN daily_prices ON card_id = uuid
