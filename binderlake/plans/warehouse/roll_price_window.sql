WITH readable AS MATERIALIZED (
    SELECT body FROM price_files WHERE json_valid(body)
), stated AS (
    SELECT json_extract_string(body, '$.meta.date') AS text FROM readable WHERE json_type(body, '$.data') = 'OBJECT'
), dump AS (
    SELECT max(TRY_CAST(text AS DATE)) AS day FROM stated WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d')
)
SELECT CASE WHEN (SELECT day FROM dump) - date > 89 THEN 'archive' ELSE 'live' END AS location,
       date, count(*) AS row_count, count(DISTINCT card_id) AS cards, sum(price)::DECIMAL(18, 2) AS price_total
FROM card_price
GROUP BY date
