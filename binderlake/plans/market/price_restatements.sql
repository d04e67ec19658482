WITH documents AS MATERIALIZED (
    SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data FROM price_files
), delivered AS (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, lead(file_id) OVER in_order AS next_file_id
    FROM (
        SELECT file_id, unnest(json_keys(data)) AS uuid, unnest(json_extract(data, '$.*')) AS payload
        FROM documents
        WHERE json_type(data) = 'OBJECT'
    )
    WINDOW in_order AS (PARTITION BY uuid ORDER BY file_id)
), found AS MATERIALIZED (
    SELECT * EXCLUDE (payload), json_extract(payload, '$.paper.' || store || '.' || path) AS series
    FROM delivered,
         unnest(['cardmarket', 'tcgplayer', 'manapool', 'cardkingdom']) AS stores(store),
         unnest(['retail.normal', 'foil.normal', 'retail.foil']) AS paths(path)
), quotes AS (
    SELECT * EXCLUDE (series), unnest(json_keys(series)) AS date,
           TRY_CAST(unnest(json_extract_string(series, '$.*')) AS DOUBLE) AS quote
    FROM found
    WHERE json_type(series) = 'OBJECT'
), earlier AS (
    SELECT uuid, next_file_id AS file_id, file_id AS previous_file_id, store, path, date, quote AS old_quote
    FROM quotes
    WHERE next_file_id IS NOT NULL
), later AS (
    SELECT uuid, file_id, previous_file_id, store, path, date, quote AS new_quote
    FROM quotes
    WHERE previous_file_id IS NOT NULL
)
SELECT uuid, file_id, previous_file_id, store, path, date,
       CASE WHEN old_quote IS NULL THEN 'added' WHEN new_quote IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       old_quote, new_quote
FROM earlier FULL JOIN later USING (uuid, file_id, previous_file_id, store, path, date)
WHERE old_quote IS DISTINCT FROM new_quote
