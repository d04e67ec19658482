-- uses: card_wide, complexity_trend
SELECT card_id, year(print_date)::INT AS year, length(text)::INT AS txt_len,
       (SELECT intercept + slope * year(print_date) FROM complexity_trend WHERE card_class = 'All') AS fitted
FROM card_wide
WHERE print_date IS NOT NULL AND text IS NOT NULL
