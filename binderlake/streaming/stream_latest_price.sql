-- uses: latest_price
SELECT * FROM latest_price
