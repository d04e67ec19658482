-- uses: judged_quotes
WITH flagged AS (
    SELECT *, NOT bool_or(path = 'retail.normal') OVER (PARTITION BY uuid) AS is_foil_price,
           bool_or(path = 'foil.normal') OVER (PARTITION BY uuid, store) AS has_preferred_foil
    FROM judged_quotes
    WHERE outcome = 'accepted'
), chosen AS (
    FROM flagged
    WHERE path = CASE WHEN NOT is_foil_price THEN 'retail.normal'
                      WHEN has_preferred_foil THEN 'foil.normal'
                      ELSE 'retail.foil' END
    QUALIFY row_number() OVER (PARTITION BY uuid, date, store ORDER BY quoted_at DESC, quote_id DESC) = 1
), days AS (
    SELECT uuid, date, is_foil_price,
           list(price ORDER BY list_position(['cardmarket', 'tcgplayer', 'manapool', 'cardkingdom'], store)) AS quotes
    FROM chosen
    GROUP BY ALL
)
SELECT uuid, date, is_foil_price, len(quotes)::INT AS stores,
       printf('%.2f', list_reduce(quotes, lambda total, quote: total + quote) / len(quotes))::DECIMAL(18, 2) AS price
FROM days
