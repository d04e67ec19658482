-- The stored stats that count as whole numbers.
WITH parsed AS (
    SELECT DISTINCT stat,
           TRY_CAST(regexp_extract(stat, '^[\s\p{Z}]*\+?[\s\p{Z}]*((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\p{Z}]*$', 1)
                    AS DOUBLE) AS number
    FROM (SELECT unnest([power, toughness]) AS stat FROM card)
)
SELECT stat, TRY_CAST(number AS BIGINT) AS whole FROM parsed WHERE number = floor(number) AND number < 2 ^ 31
