WITH files AS (
    SELECT 'catalog' AS dump, file_id, body FROM catalog_files
    UNION ALL
    SELECT 'prices', file_id, body FROM price_files
), parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
           min(file_id) OVER (PARTITION BY dump, body) AS original
    FROM files
)
SELECT dump, file_id,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            ELSE 'ok' END AS status,
       strlen(body) AS bytes,
       CASE WHEN status = 'ok' THEN len(json_keys(document, '$.data')) END AS entries,
       CASE WHEN status = 'ok' AND original < file_id THEN original END AS copy_of
FROM parsed
