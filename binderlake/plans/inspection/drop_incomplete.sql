-- uses: quoted_days
SELECT uuid, day AS date, price FROM quoted_days WHERE day IS NOT NULL AND price IS NOT NULL
