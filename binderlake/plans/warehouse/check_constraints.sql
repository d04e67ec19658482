-- uses: card_table, card_types_table, card_mana_table, card_price_table
WITH tested AS (
    SELECT 'card' AS table_name, MAP {
        'card_id primary_key': count(*) FILTER (card_id IS NULL OR sharing > 1),
        'card_id max_length': count(*) FILTER (length(card_id) > 50),
        'name not_null': count(*) FILTER (name IS NULL),
        'name max_length': count(*) FILTER (length(name) > 150),
        'is_funny not_null': count(*) FILTER (is_funny IS NULL),
        'layout max_length': count(*) FILTER (length(layout) > 50),
        'power max_length': count(*) FILTER (length(power) > 3),
        'toughness max_length': count(*) FILTER (length(toughness) > 3)
    } AS counts
    FROM (SELECT *, count(*) OVER (PARTITION BY card_id) AS sharing FROM card_table)
    UNION ALL
    SELECT 'card_types', MAP {
        'card_id foreign_key': count(*) FILTER (card_id NOT IN (SELECT card_id FROM card_table)),
        'card_id not_null': count(*) FILTER (card_id IS NULL),
        'card_id max_length': count(*) FILTER (length(card_id) > 50),
        'sub_types max_length': count(*) FILTER (length(sub_types) > 50),
        'types max_length': count(*) FILTER (length(types) > 100),
        'super_types max_length': count(*) FILTER (length(super_types) > 50)
    }
    FROM card_types_table
    UNION ALL
    SELECT 'card_mana', MAP {
        'card_id foreign_key': count(*) FILTER (card_id NOT IN (SELECT card_id FROM card_table)),
        'card_id not_null': count(*) FILTER (card_id IS NULL),
        'card_id max_length': count(*) FILTER (length(card_id) > 50),
        'color_id max_length': count(*) FILTER (length(color_id) > 10),
        'colors max_length': count(*) FILTER (length(colors) > 20),
        'cmc not_null': count(*) FILTER (cmc IS NULL),
        'mana_cost not_null': count(*) FILTER (mana_cost IS NULL),
        'mana_cost max_length': count(*) FILTER (length(mana_cost) > 20),
        'mana_value not_null': count(*) FILTER (mana_value IS NULL)
    }
    FROM card_mana_table
    UNION ALL
    SELECT 'card_price', MAP {
        'card_id not_null': count(*) FILTER (card_id IS NULL),
        'card_id max_length': count(*) FILTER (length(card_id) > 50),
        'price not_null': count(*) FILTER (price IS NULL),
        'price range': count(*) FILTER (abs(price) >= 1000000),
        'date not_null': count(*) FILTER (date IS NULL),
        'printings max_length': count(*) FILTER (length(printings) > 100)
    }
    FROM card_price_table
)
SELECT table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS rule, value AS violations
FROM (SELECT table_name, unnest(map_entries(counts), recursive := true) FROM tested)
