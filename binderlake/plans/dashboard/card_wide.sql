SELECT * FROM card JOIN card_types USING (card_id) JOIN card_mana USING (card_id)
