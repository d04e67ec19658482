-- DuckDB's levenshtein counts bytes, so each pair is first spelled with one byte for each of its distinct characters.
-- uses: first_per_name, current_prices
WITH spellings AS (
    SELECT name, is_requested,
           string_split(translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS letters
    FROM (SELECT name, true AS is_requested FROM card_requests UNION SELECT name, false FROM first_per_name)
    WHERE trim(name, ' ') <> ''
), pairs AS (
    SELECT asked.name AS requested, known.name, asked.letters AS one, known.letters AS other, one || other AS alphabet
    FROM spellings AS asked, spellings AS known
    WHERE asked.is_requested AND NOT known.is_requested AND abs(len(asked.letters) - len(known.letters)) <= 2
), candidates AS (
    SELECT requested, name, levenshtein(
        array_to_string([chr(list_position(distinct_letters, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(distinct_letters, letter)) FOR letter IN other], '')
    )::INT AS distance
    FROM (SELECT *, list_distinct(alphabet) AS distinct_letters FROM pairs)
    QUALIFY distance <= 2 AND distance = min(distance) OVER (PARTITION BY requested)
), matches AS (
    SELECT requested, first(name ORDER BY name <> requested, name) AS name, distance, count(*) AS candidates
    FROM candidates
    GROUP BY ALL
)
SELECT request_id, matches.name, card_id, distance, coalesce(matches.candidates, 0) AS candidates, price_date, price
FROM card_requests
LEFT JOIN matches ON card_requests.name = requested
LEFT JOIN first_per_name ON matches.name = first_per_name.name
LEFT JOIN current_prices ON card_id = current_prices.uuid
