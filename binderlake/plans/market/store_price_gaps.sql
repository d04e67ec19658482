-- uses: quoted_days
WITH quotes AS (
    SELECT uuid, day, unnest([1, 2, 3, 4]) AS place,
           unnest(['cardmarket', 'tcgplayer', 'manapool', 'cardkingdom']) AS store,
           unnest([cardmarket, tcgplayer, manapool, cardkingdom]) AS quote
    FROM quoted_days
)
SELECT date_trunc('week', day)::DATE AS week_start, a.store AS store_a, b.store AS store_b, count(*) AS compared,
       count(*) FILTER (a.quote < b.quote) AS a_cheaper, count(*) FILTER (b.quote < a.quote) AS b_cheaper,
       geomean(a.quote / b.quote) AS price_ratio, max(abs(a.quote - b.quote)) AS max_gap
FROM quotes a JOIN quotes b USING (uuid, day)
WHERE a.place < b.place AND a.quote > 0 AND b.quote > 0
GROUP BY ALL
