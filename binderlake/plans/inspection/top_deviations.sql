WITH weeks AS (
    SELECT *, date_trunc('week', date) AS week_start, (price * 100)::HUGEINT AS cents, count(*) OVER week AS n,
           sum(cents) OVER week AS total, sum(cents * cents) OVER week AS squares
    FROM card_price JOIN card USING (card_id)
    WINDOW week AS (PARTITION BY date_trunc('week', date))
), peak AS (
    FROM weeks
    WHERE n >= 3
    QUALIFY rank() OVER (ORDER BY (n * squares - total * total) / (n * (n - 1)) DESC, week_start) = 1
)
SELECT (row_number() OVER (ORDER BY abs(cents * n - total) DESC, price DESC, card_id, date))::INT AS position,
       card_id, name, date, price, abs(cents * n - total) / n / 100 AS abs_deviation
FROM peak
QUALIFY position <= 25
