-- Every printing, with the shape, text and day of its release date and its place in the dump.
-- uses: catalog_sets
WITH cards AS (
    SELECT file_id, set_pos, set_code, unnest(cards) AS card, generate_subscripts(cards, 1) - 1 AS card_pos
    FROM catalog_sets
), released AS (
    SELECT *,
           card -> 'originalReleaseDate' AS released,
           CASE coalesce(json_type(released), 'NULL')
               WHEN 'NULL' THEN 'absent' WHEN 'VARCHAR' THEN 'string'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' ELSE 'other'
           END AS date_shape,
           CASE date_shape
               WHEN 'object' THEN json_extract(released, ['date', 'value', 'text', 'original'])
               WHEN 'list' THEN json_extract(released, '$[*]')
               ELSE [released]
           END AS places,
           [regexp_replace(place ->> '$', '^[\s\v\p{Z}\x1c-\x1f\x85]+|[\s\v\p{Z}\x1c-\x1f\x85]+$', '', 'g')
            FOR place IN places IF json_type(place) = 'VARCHAR'] AS texts
    FROM cards
)
SELECT file_id, set_pos, card_pos::INT AS card_pos, set_code,
       card ->> 'name' AS name,
       from_json(card -> 'colorIdentity', '["VARCHAR"]') AS color_id,
       from_json(card -> 'colors', '["VARCHAR"]') AS colors,
       list_filter([TRY_CAST(card ->> 'convertedManaCost' AS DOUBLE)], lambda x: isfinite(x))[1] AS converted_mana_cost,
       (card ->> 'isFunny')::BOOLEAN AS is_funny,
       card ->> 'layout' AS layout,
       card ->> 'manaCost' AS mana_cost,
       list_filter([TRY_CAST(card ->> 'manaValue' AS DOUBLE)], lambda x: isfinite(x))[1] AS mana_value,
       from_json(card -> 'printings', '["VARCHAR"]') AS printings,
       from_json(card -> 'subtypes', '["VARCHAR"]') AS sub_types,
       from_json(card -> 'supertypes', '["VARCHAR"]') AS super_types,
       card ->> 'text' AS text,
       from_json(card -> 'types', '["VARCHAR"]') AS types,
       card ->> 'uuid' AS card_id,
       card ->> 'power' AS power,
       card ->> 'toughness' AS toughness,
       card ->> 'originalReleaseDate' AS print_date,
       date_shape,
       list_filter(texts, lambda it: it <> '')[1] AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE) END AS print_day,
       [file_id, set_pos, card_pos] AS place
FROM released
