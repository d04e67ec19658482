-- uses: catalog_sets
WITH RECURSIVE documents AS MATERIALIZED (
    SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data FROM price_files
), visits AS (
    FROM (
        SELECT 'catalog' AS dump, file_id, []::VARCHAR[] AS keys, unnest(cards) AS value FROM catalog_sets
        UNION ALL
        SELECT 'prices', file_id, [], unnest(json_extract(data, '$.*')) FROM documents WHERE json_type(data) = 'OBJECT'
    )
    UNION ALL
    SELECT dump, file_id, list_append(keys, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM visits
    WHERE json_type(value) = 'OBJECT' AND len(keys) < CASE dump WHEN 'catalog' THEN 1 ELSE 4 END
), counted AS (
    SELECT dump, array_to_string(keys, '.') AS path,
           CASE coalesce(json_type(value), 'NULL')
               WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
               WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
           count(*) AS occurrences, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id
    FROM visits
    WHERE keys <> []
    GROUP BY ALL
), expecting AS (
    SELECT *, CASE
        WHEN dump = 'prices' THEN CASE WHEN regexp_full_match(
            path, 'paper(\.(cardmarket|tcgplayer|manapool|cardkingdom)(\.retail(\.normal|\.foil)?|\.foil(\.normal)?)?)?'
        ) THEN 'object' END
        WHEN path IN ('uuid', 'name', 'layout', 'text', 'manaCost', 'power', 'toughness') THEN 'string'
        WHEN path IN ('colorIdentity', 'colors', 'types', 'subtypes', 'supertypes', 'printings') THEN 'list'
        WHEN path IN ('convertedManaCost', 'manaValue') THEN 'number'
        WHEN path = 'isFunny' THEN 'boolean'
        WHEN path = 'originalReleaseDate' THEN json_type
    END AS expected
    FROM counted
)
SELECT * EXCLUDE (expected),
       CASE WHEN expected IS NULL THEN 'unread' WHEN json_type IN ('null', expected) THEN 'ok' ELSE 'mistyped' END
           AS status
FROM expecting
