-- uses: quoted_days
WITH days AS (
    SELECT uuid, day, mean, [cardmarket, tcgplayer, manapool, cardkingdom] AS quotes
    FROM quoted_days
    WHERE day IS NOT NULL AND price IS NOT NULL
), moves AS (
    SELECT later.uuid, later.mean - earlier.mean AS change,
           coalesce(list_avg([pair[1] - pair[2] FOR pair IN list_zip(later.quotes, earlier.quotes)]), 0) AS repricing,
           [quote IS NULL FOR quote IN later.quotes] <> [quote IS NULL FOR quote IN earlier.quotes] AS is_mixed
    FROM days AS later JOIN days AS earlier ON later.uuid = earlier.uuid AND later.day = earlier.day + 1
)
SELECT uuid, count(*) AS moves, count(*) FILTER (is_mixed) AS mixed_moves,
       sum(abs(change))::DECIMAL(28, 4) AS total_change, sum(abs(repricing))::DECIMAL(28, 4) AS total_repricing,
       sum(abs(change - repricing))::DECIMAL(28, 4) AS total_mix
FROM moves
GROUP BY uuid
