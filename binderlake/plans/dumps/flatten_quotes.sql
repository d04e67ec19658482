-- uses: current_payloads
WITH at_stores AS (
    SELECT uuid, payload, unnest(['cardmarket', 'tcgplayer', 'manapool', 'cardkingdom']) AS store
    FROM current_payloads
), at_paths AS (
    SELECT *, unnest(['retail.normal', 'foil.normal', 'retail.foil']) AS path FROM at_stores
), found AS MATERIALIZED (
    SELECT uuid, store, path, json_extract(payload, '$.paper.' || store || '.' || path) AS series FROM at_paths
)
SELECT uuid, store, path,
       unnest(CASE WHEN json_keys(series) = [] THEN [NULL] ELSE json_keys(series) END) AS date,
       TRY_CAST(unnest(json_extract_string(series, '$.*')) AS DOUBLE) AS quote
FROM found
WHERE json_type(series) = 'OBJECT'
