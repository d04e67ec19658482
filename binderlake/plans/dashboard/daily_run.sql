-- uses: accepted_cards, accepted_prices
SELECT date_trunc('week', date)::DATE AS week_start,
       CASE WHEN trim(coalesce(color_id, ''), ' ') = '' THEN 'Colorless'
            WHEN color_id NOT LIKE '%,%' THEN 'Mono-colored'
            ELSE len(string_split(color_id, ',')) || ' colors' END AS color_amount,
       stddev_samp(price) AS price_volatility, count(*) AS sample_size
FROM accepted_prices JOIN accepted_cards USING (card_id)
GROUP BY ALL
HAVING sample_size >= 3
