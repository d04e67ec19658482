-- uses: kept_cards, daily_prices
SELECT card_id, date, price, printings
FROM daily_prices JOIN (FROM kept_cards QUALIFY place = max(place) OVER (PARTITION BY card_id)) ON uuid = card_id
