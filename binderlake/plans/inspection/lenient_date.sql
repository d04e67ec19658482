SELECT quote_date,
       CASE WHEN regexp_full_match(quote_date, '\d{4}-\d\d-\d\d') AND quote_date >= '0001'
            THEN TRY_CAST(quote_date AS DATE) END AS result,
       count(*) AS occurrences
FROM quote_feed
GROUP BY ALL
