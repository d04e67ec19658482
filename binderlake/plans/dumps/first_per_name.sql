-- uses: first_printings
SELECT name, card_id, set_code, file_id, set_pos, card_pos, printing_rows FROM first_printings
