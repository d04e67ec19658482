-- uses: chosen_quotes
SELECT uuid, store, is_foil_price, path, count(*) AS entries, count(quote) AS quotes FROM chosen_quotes GROUP BY ALL
