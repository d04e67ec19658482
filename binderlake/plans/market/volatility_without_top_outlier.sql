-- uses: priced_cards
WITH measured AS (
    SELECT *, abs(price * count(*) OVER chart_point - sum(price) OVER chart_point) AS distance
    FROM priced_cards
    WINDOW chart_point AS (PARTITION BY week_start, color_amount)
), marked AS (
    SELECT *, first_value(card_id) OVER (
               PARTITION BY week_start, color_amount ORDER BY distance DESC, price DESC, card_id
           ) AS outlier_card_id
    FROM measured
)
SELECT week_start, color_amount, stddev_samp(price) AS price_volatility, outlier_card_id,
       count(*) FILTER (card_id <> outlier_card_id) AS remaining_rows,
       CASE WHEN remaining_rows >= 3 THEN stddev_samp(price) FILTER (card_id <> outlier_card_id) END
           AS remaining_volatility
FROM marked
GROUP BY week_start, color_amount, outlier_card_id
HAVING count(*) >= 3
