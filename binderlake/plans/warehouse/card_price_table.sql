-- uses: kept_cards, quoted_days
SELECT card_id, price, day AS date,
       left(array_to_string([coalesce(item, 'None') FOR item IN printings], ','), 100) AS printings
FROM quoted_days
JOIN (FROM kept_cards QUALIFY place = max(place) OVER (PARTITION BY card_id)) ON uuid = card_id
WHERE price IS NOT NULL AND day IS NOT NULL
