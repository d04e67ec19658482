-- Each uuid's payload in the last readable price document that holds it.
WITH documents AS MATERIALIZED (
    SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data
    FROM price_files
), delivered AS (
    SELECT file_id, unnest(json_keys(data)) AS uuid, unnest(json_extract(data, '$.*')) AS payload
    FROM documents
    WHERE json_type(data) = 'OBJECT'
)
SELECT uuid, file_id, count(*) OVER (PARTITION BY uuid) AS deliveries, payload
FROM delivered
QUALIFY file_id = max(file_id) OVER (PARTITION BY uuid)
