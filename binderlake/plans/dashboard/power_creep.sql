-- uses: scored_creatures, power_creep_curves
SELECT card_id, name, era, cmc, keyword_points::INT AS keyword_points, power_points,
       c0 + c1 * cmc + c2 * cmc * cmc AS fitted
FROM scored_creatures JOIN power_creep_curves USING (era)
