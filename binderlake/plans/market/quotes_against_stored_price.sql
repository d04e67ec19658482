-- uses: usable_quotes, price_per_day
SELECT quote_id, uuid, quote.date AS quote_date, quote.price, stored.date AS stored_date, stored.price AS stored_price,
       CASE WHEN stored.price > 0 THEN quote.price / stored.price END AS ratio
FROM usable_quotes quote ASOF LEFT JOIN price_per_day stored ON uuid = card_id AND quote.date >= stored.date
