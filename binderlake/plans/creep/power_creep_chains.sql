-- uses: dated_creatures, outclassing_pairs
WITH RECURSIVE depths(card_id, depth) AS (
    SELECT card_id, 1 FROM dated_creatures
    UNION
    SELECT better_id, depth + 1 FROM depths JOIN outclassing_pairs ON card_id = worse_id
), generations AS (
    SELECT card_id, max(depth) AS generation FROM depths GROUP BY card_id
), steps AS (
    SELECT better_id, min(worse_id) AS worse_id
    FROM outclassing_pairs
    JOIN generations better ON better.card_id = better_id
    JOIN generations worse ON worse.card_id = worse_id
    WHERE better.generation = worse.generation + 1
    GROUP BY better_id
), chains(card_id, generation, previous_id, origin_id) AS (
    SELECT card_id, 1, NULL::VARCHAR, card_id FROM generations WHERE generation = 1
    UNION ALL
    SELECT better_id, generation + 1, card_id, origin_id FROM chains JOIN steps ON card_id = worse_id
)
SELECT * FROM chains
