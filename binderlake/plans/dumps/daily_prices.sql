-- uses: quoted_days
SELECT * EXCLUDE (mean, day) FROM quoted_days
