-- uses: daily_prices
SELECT * EXCLUDE (price) FROM daily_prices
