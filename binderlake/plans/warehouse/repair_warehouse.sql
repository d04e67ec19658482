WITH ranked AS (
    SELECT *, card_id IN (SELECT card_id FROM card) AS is_known, row_number() OVER best_first AS place,
           rank() OVER best_first AS standing, first_value(price) OVER best_first AS best_price
    FROM card_price
    WINDOW best_first AS (PARTITION BY card_id, date ORDER BY price DESC, printings DESC NULLS LAST)
)
SELECT 'card_price' AS table_name, card_id, date, price, printings,
       CASE WHEN NOT is_known THEN 'orphan' WHEN standing = 1 THEN 'repeat' ELSE 'conflict' END AS reason,
       count(*) AS copies, CASE WHEN is_known THEN best_price END AS kept_price
FROM ranked
WHERE NOT is_known OR place > 1
GROUP BY ALL
UNION ALL BY NAME
SELECT table_name, card_id, 'orphan' AS reason, count(*) AS copies
FROM (SELECT 'card_types' AS table_name, card_id FROM card_types UNION ALL SELECT 'card_mana', card_id FROM card_mana)
WHERE card_id NOT IN (SELECT card_id FROM card)
GROUP BY ALL
