SELECT points::INT AS result, count(*) AS occurrences
FROM (SELECT (SELECT count(*) FROM keyword_terms WHERE contains(lower(text), lower(term))) AS points FROM card)
GROUP BY ALL
