-- uses: latest_price
SELECT card_id, name, print_date, price, price_date, coalesce(nullif(colors, ''), 'Colorless') AS colors, cmc,
       CASE WHEN cmc <= 2 THEN '0-2' WHEN cmc <= 4 THEN '3-4' WHEN cmc <= 6 THEN '5-6' ELSE '7+' END AS cmc_bucket,
       CASE WHEN types ILIKE '%creature%' THEN 'Creature' ELSE 'Non-Creature' END AS card_class
FROM card JOIN card_mana USING (card_id) JOIN latest_price USING (card_id) LEFT JOIN card_types USING (card_id)
