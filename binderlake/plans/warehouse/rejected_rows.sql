-- uses: kept_card_rows, card_price_table
WITH cards AS (
    SELECT card_id, name, list_sort([rule FOR rule IN [
        CASE WHEN sharing > 1 THEN 'card.card_id.primary_key' END,
        CASE WHEN length(card_id) > 50 THEN 'card.card_id.max_length' END,
        CASE WHEN length(card_id) > 50 THEN 'card_types.card_id.max_length' END,
        CASE WHEN length(card_id) > 50 THEN 'card_mana.card_id.max_length' END,
        CASE WHEN name IS NULL THEN 'card.name.not_null' END,
        CASE WHEN length(name) > 150 THEN 'card.name.max_length' END,
        CASE WHEN length(layout) > 50 THEN 'card.layout.max_length' END,
        CASE WHEN length(power) > 3 THEN 'card.power.max_length' END,
        CASE WHEN length(toughness) > 3 THEN 'card.toughness.max_length' END,
        CASE WHEN length(sub_types) > 50 THEN 'card_types.sub_types.max_length' END,
        CASE WHEN length(types) > 100 THEN 'card_types.types.max_length' END,
        CASE WHEN length(super_types) > 50 THEN 'card_types.super_types.max_length' END
    ] IF rule IS NOT NULL]) AS rules
    FROM (SELECT *, count(*) OVER (PARTITION BY card_id) AS sharing FROM kept_card_rows)
), prices AS (
    SELECT card_id, date, price, list_sort([rule FOR rule IN [
        CASE WHEN length(card_id) > 50 THEN 'card_price.card_id.max_length' END,
        CASE WHEN abs(price) >= 1000000 THEN 'card_price.price.range' END,
        CASE WHEN has_rejected_card THEN 'card_rejected' END
    ] IF rule IS NOT NULL]) AS rules
    FROM (SELECT *, card_id IN (SELECT card_id FROM cards WHERE rules <> []) AS has_rejected_card FROM card_price_table)
)
SELECT 'card' AS kind, card_id, name, NULL::DATE AS date, NULL::DECIMAL(18, 2) AS price, rules
FROM cards WHERE rules <> []
UNION ALL
SELECT 'price', card_id, NULL, date, price, rules FROM prices WHERE rules <> []
