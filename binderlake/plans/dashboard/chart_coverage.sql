-- uses: latest_price, whole_stats
WITH cards AS (
    SELECT price,
           CASE WHEN card_types.card_id IS NULL THEN 'no_types' END AS no_types,
           CASE WHEN card_mana.card_id IS NULL THEN 'no_mana' END AS no_mana,
           CASE WHEN price IS NULL THEN 'unpriced' END AS unpriced,
           CASE WHEN print_date IS NULL THEN 'undated' END AS undated,
           CASE WHEN text IS NULL THEN 'no_text' END AS no_text,
           CASE WHEN regexp_matches(types, '(?i)(^|[^\pL\pN_])creature($|[^\pL\pN_])') THEN NULL
                ELSE 'not_creature' END AS not_creature,
           CASE WHEN power IN (SELECT stat FROM whole_stats) AND toughness IN (SELECT stat FROM whole_stats) THEN NULL
                ELSE 'odd_stats' END AS odd_stats
    FROM card
    LEFT JOIN card_types USING (card_id) LEFT JOIN card_mana USING (card_id) LEFT JOIN latest_price USING (card_id)
), outcomes AS (
    SELECT price, unnest(map_entries(MAP {
        'power_creep': coalesce(no_types, no_mana, not_creature, undated, odd_stats, 'included'),
        'complexity_creep': coalesce(no_types, no_mana, undated, no_text, 'included'),
        'price_by_characteristic': coalesce(no_mana, unpriced, 'included'),
        'price_by_era_and_cmc': coalesce(no_mana, unpriced, undated, 'included')
    }), recursive := true)
    FROM cards
)
SELECT key AS analysis, value AS outcome, count(*) AS cards, count(price) AS priced_cards,
       median(price::DECIMAL(9, 3)) AS median_price
FROM outcomes
GROUP BY ALL
