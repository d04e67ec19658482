-- uses: kept_cards
SELECT DISTINCT card_id FROM kept_cards
