-- The normal equations, solved by Cramer's rule in exact integers.
-- uses: scored_creatures
WITH sums AS (
    SELECT era, count(*) AS n, count(DISTINCT x) AS levels,
           sum(x) AS s1, sum(x * x) AS s2, sum(x * x * x) AS s3, sum(x * x * x * x) AS s4,
           sum(y) AS t0, sum(x * y) AS t1, sum(x * x * y) AS t2
    FROM (SELECT era, cmc::HUGEINT AS x, power_points::HUGEINT AS y FROM scored_creatures)
    GROUP BY era
), solved AS (
    SELECT era, n,
           n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2) AS det,
           CASE WHEN n < 3 THEN NULL
                WHEN levels = 1 THEN [t0 / n, 0, 0]
                WHEN levels = 2
                    THEN [(t0 * s2 - t1 * s1) / (n * s2 - s1 * s1), (n * t1 - s1 * t0) / (n * s2 - s1 * s1), 0]
                ELSE [(t0 * (s2 * s4 - s3 * s3) - t1 * (s1 * s4 - s2 * s3) + t2 * (s1 * s3 - s2 * s2)) / det,
                      (t1 * (n * s4 - s2 * s2) - t0 * (s1 * s4 - s2 * s3) - t2 * (n * s3 - s1 * s2)) / det,
                      (t0 * (s1 * s3 - s2 * s2) - t1 * (n * s3 - s1 * s2) + t2 * (n * s2 - s1 * s1)) / det]
           END AS c
    FROM sums
)
SELECT era, n, c[1] AS c0, c[2] AS c1, c[3] AS c2 FROM solved
