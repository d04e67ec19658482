-- The sets of the readable catalog documents, in written order.
WITH documents AS MATERIALIZED (
    SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data
    FROM catalog_files
)
SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY entry.id) - 1)::INT AS set_pos,
       entry.key AS set_code,
       json_extract(entry.value, '$.cards[*]') AS cards
FROM (FROM documents WHERE json_type(data) = 'OBJECT'), json_each(data) AS entry
