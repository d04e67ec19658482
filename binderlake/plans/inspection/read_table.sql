SELECT card_id, name FROM card WHERE card_id NOT IN (SELECT card_id FROM card_price)
