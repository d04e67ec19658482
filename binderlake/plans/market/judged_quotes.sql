-- One copy of each quote of the feed, with its real day and the first reason not to store it.
SELECT *,
       CASE WHEN regexp_full_match(quote_date, '\d{4}-\d\d-\d\d') AND quote_date >= '0001'
            THEN TRY_CAST(quote_date AS DATE) END AS date,
       CASE WHEN uuid IS NULL OR store IS NULL OR path IS NULL OR quote_date IS NULL OR price IS NULL
                 OR quoted_at IS NULL THEN 'missing_field'
            WHEN date IS NULL THEN 'bad_date'
            WHEN NOT (isfinite(price) AND price > 0) THEN 'bad_price'
            WHEN store NOT IN ('cardmarket', 'tcgplayer', 'manapool', 'cardkingdom') THEN 'other_store'
            WHEN path NOT IN ('retail.normal', 'retail.foil', 'foil.normal') THEN 'other_path'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT ON (quote_id) * FROM quote_feed)
