-- A price survives a pass if its squared deviation is at most nine variances, tested in exact integers.
-- uses: priced_cards
WITH RECURSIVE passes(week_start, color_amount, cents, pass) AS (
    SELECT week_start, color_amount, (price * 100)::HUGEINT, 0 FROM priced_cards
    UNION ALL
    SELECT week_start, color_amount, cents, pass + 1
    FROM (
        SELECT *, (n * cents - total) * (n * cents - total) * (n - 1) <= 9 * n * (n * squares - total * total) AS kept
        FROM (
            SELECT *, count(*) OVER rest AS n, sum(cents) OVER rest AS total, sum(cents * cents) OVER rest AS squares
            FROM passes
            WINDOW rest AS (PARTITION BY week_start, color_amount)
        )
    )
    QUALIFY kept AND NOT bool_and(kept) OVER (PARTITION BY week_start, color_amount)
), summaries AS (
    SELECT week_start, color_amount, max(count(*)) OVER (PARTITION BY week_start, color_amount) AS sample_size,
           pass AS rounds, count(*) AS kept_rows, avg(cents) / 100 AS clipped_mean,
           stddev_samp(cents) / 100 AS clipped_volatility
    FROM passes
    GROUP BY week_start, color_amount, pass
)
FROM summaries
WHERE sample_size >= 3
QUALIFY rounds = max(rounds) OVER (PARTITION BY week_start, color_amount)
