-- uses: catalog_sets
SELECT file_id, set_pos, set_code, coalesce(len(cards), 0)::INT AS card_count, cards[1] ->> 'uuid' AS first_uuid
FROM catalog_sets
