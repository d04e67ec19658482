-- The entries of the one series that counts for each uuid and store.
-- uses: flatten_quotes
WITH flagged AS (
    SELECT *,
           NOT bool_or(path = 'retail.normal' AND date IS NOT NULL) OVER (PARTITION BY uuid) AS is_foil_price,
           bool_or(path = 'foil.normal') OVER (PARTITION BY uuid, store) AS has_preferred_foil
    FROM flatten_quotes
)
SELECT uuid, store, is_foil_price, path, date, quote
FROM flagged
WHERE date IS NOT NULL
  AND path = CASE WHEN NOT is_foil_price THEN 'retail.normal'
                  WHEN has_preferred_foil THEN 'foil.normal'
                  ELSE 'retail.foil' END
