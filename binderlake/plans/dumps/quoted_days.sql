-- The daily prices with their unrounded mean, and the real day that their date text stands for.
-- uses: chosen_quotes
WITH aligned AS (
    SELECT uuid, date, is_foil_price,
           max(quote) FILTER (store = 'cardmarket') AS cardmarket,
           max(quote) FILTER (store = 'tcgplayer') AS tcgplayer,
           max(quote) FILTER (store = 'manapool') AS manapool,
           max(quote) FILTER (store = 'cardkingdom') AS cardkingdom,
           nullif(count(quote), 0) AS quotes
    FROM chosen_quotes
    GROUP BY ALL
)
SELECT * EXCLUDE (quotes),
       (coalesce(cardmarket, 0) + coalesce(tcgplayer, 0) + coalesce(manapool, 0) + coalesce(cardkingdom, 0))
           / quotes AS mean,
       printf('%.2f', mean)::DECIMAL(18, 2) AS price,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN TRY_CAST(date AS DATE) END AS day
FROM aligned
