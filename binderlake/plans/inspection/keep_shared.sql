-- uses: kept_cards
SELECT card_id, name FROM kept_cards
