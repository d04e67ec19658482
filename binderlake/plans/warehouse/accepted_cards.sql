-- The cards that a refresh stores. Columns that the load cuts to size cannot be too long.
-- uses: kept_card_rows
SELECT *
FROM (FROM kept_card_rows QUALIFY count(*) OVER (PARTITION BY card_id) = 1)
WHERE length(name) <= 150
  AND greatest(length(card_id), length(layout), length(sub_types), length(super_types)) <= 50
  AND greatest(length(power), length(toughness), 0) <= 3
  AND greatest(length(types), 0) <= 100
