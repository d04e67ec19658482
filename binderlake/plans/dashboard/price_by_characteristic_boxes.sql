-- uses: price_by_characteristic
WITH sorted AS (
    SELECT cmc_bucket, card_class, list_sort(list((price * 100)::DOUBLE)) AS cents,
           [least(greatest(len(cents) * p + 0.5, 1), len(cents)) FOR p IN [0.25, 0.5, 0.75]] AS ranks
    FROM price_by_characteristic
    GROUP BY cmc_bucket, card_class
), boxes AS (
    SELECT cmc_bucket, card_class,
           [cents[floor(r)::INT] + (r - floor(r)) * (cents[ceil(r)::INT] - cents[floor(r)::INT]) FOR r IN ranks] AS q
    FROM sorted
), fenced AS (
    SELECT *, price * 100 BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_within
    FROM price_by_characteristic JOIN boxes USING (cmc_bucket, card_class)
)
SELECT cmc_bucket, card_class, count(*) AS n, min(price) AS min_price,
       q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3, max(price) AS max_price,
       min(price) FILTER (is_within) AS lower_whisker, max(price) FILTER (is_within) AS upper_whisker,
       count(*) FILTER (NOT is_within) AS n_outliers
FROM fenced
GROUP BY cmc_bucket, card_class, q
