-- uses: latest_price
SELECT * FROM latest_price JOIN card USING (card_id) JOIN card_mana USING (card_id) LEFT JOIN card_types USING (card_id)
