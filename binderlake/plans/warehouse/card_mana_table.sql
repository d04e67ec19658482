-- uses: kept_card_rows
SELECT card_id, color_id, colors, cmc, mana_cost, mana_value FROM kept_card_rows
