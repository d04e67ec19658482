-- uses: accepted_cards
WITH stored AS (
    SELECT * FROM card LEFT JOIN card_types USING (card_id) LEFT JOIN card_mana USING (card_id)
), compared AS (
    SELECT incoming.*, stored.card_id IS NULL AS is_new,
           [field FOR field IN json_keys(to_json(incoming))
            IF NOT is_new AND (to_json(incoming) ->> field) IS DISTINCT FROM (to_json(stored) ->> field)] AS changed
    FROM accepted_cards AS incoming LEFT JOIN stored ON incoming.card_id = stored.card_id
)
SELECT * EXCLUDE (is_new, changed),
       CASE WHEN is_new THEN 'inserted' WHEN changed = [] THEN 'unchanged' ELSE 'updated' END AS action,
       list_sort(changed) AS changed_columns
FROM compared
UNION ALL
SELECT *, 'kept', [] FROM stored WHERE card_id NOT IN (SELECT card_id FROM accepted_cards)
