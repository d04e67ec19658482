-- uses: first_printings, kept_cards, quoted_days
SELECT (SELECT count(DISTINCT card_id) FROM kept_cards) AS shared_ids,
       (SELECT count(*) FROM kept_cards) AS card_rows,
       count(*) FILTER (uuid IN (SELECT card_id FROM kept_cards)) AS price_rows,
       (SELECT count(*) FROM first_printings) - (SELECT count(*) FROM kept_cards) AS unpriced_cards,
       count(DISTINCT uuid) FILTER (uuid NOT IN (SELECT card_id FROM kept_cards)) AS unmatched_price_ids
FROM quoted_days
