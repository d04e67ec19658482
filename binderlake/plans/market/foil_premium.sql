-- uses: flatten_quotes
WITH quotes AS (
    SELECT uuid, store, path, TRY_CAST(date AS DATE) AS day, quote
    FROM flatten_quotes
    WHERE quote > 0 AND regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
)
SELECT store, date_trunc('week', day)::DATE AS week_start, count(*) AS pairs, count(DISTINCT uuid) AS cards,
       median(foil.quote / normal.quote) AS median_ratio, count(*) FILTER (foil.quote < normal.quote) AS foil_cheaper
FROM quotes normal JOIN quotes foil USING (uuid, store, day)
WHERE normal.path = 'retail.normal' AND foil.path = 'retail.foil'
GROUP BY ALL
