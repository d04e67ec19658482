-- uses: kept_card_rows
SELECT card_id, sub_types, types, super_types FROM kept_card_rows
