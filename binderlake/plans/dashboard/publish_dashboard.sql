-- uses: power_creep, power_creep_curves, complexity_creep, complexity_trend, price_by_characteristic
-- uses: price_by_characteristic_boxes, price_volatility_by_color, color_anomaly, price_by_era_and_cmc
-- uses: price_by_era_boxes
SELECT 'power_creep' AS dataset, count(*) AS row_count, count(DISTINCT card_id) AS cards FROM power_creep
UNION ALL SELECT 'power_creep_curves', count(*), NULL FROM power_creep_curves
UNION ALL SELECT 'complexity_creep', count(*), count(DISTINCT card_id) FROM complexity_creep
UNION ALL SELECT 'complexity_trend', count(*), NULL FROM complexity_trend
UNION ALL SELECT 'price_by_characteristic', count(*), count(DISTINCT card_id) FROM price_by_characteristic
UNION ALL SELECT 'price_by_characteristic_boxes', count(*), NULL FROM price_by_characteristic_boxes
UNION ALL SELECT 'price_volatility_by_color', count(*), NULL FROM price_volatility_by_color
UNION ALL SELECT 'color_anomaly', count(*), count(DISTINCT card_id) FROM color_anomaly
UNION ALL SELECT 'price_by_era_and_cmc', count(*), count(DISTINCT card_id) FROM price_by_era_and_cmc
UNION ALL SELECT 'price_by_era_boxes', count(*), NULL FROM price_by_era_boxes
