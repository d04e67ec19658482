-- uses: current_prices
SELECT * FROM current_prices
