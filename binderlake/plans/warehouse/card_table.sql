-- uses: kept_card_rows
SELECT card_id, name, is_funny, layout, text, print_date, power, toughness FROM kept_card_rows
