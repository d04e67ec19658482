-- Each uuid's last real day with a price.
-- uses: quoted_days
SELECT uuid, day AS price_date, price, is_foil_price, count(*) OVER (PARTITION BY uuid) AS priced_days
FROM quoted_days
WHERE day IS NOT NULL AND price IS NOT NULL
QUALIFY day = max(day) OVER (PARTITION BY uuid)
