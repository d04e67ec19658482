-- uses: catalog_printings, first_printings, current_payloads, quoted_days
WITH reprints AS (
    SELECT name, count(DISTINCT card_id) AS priced, arg_min(card_id, place) AS fallback_id
    FROM catalog_printings
    WHERE card_id IN (SELECT uuid FROM quoted_days)
    GROUP BY name
)
SELECT dropped.name, card_id,
       CASE WHEN card_id IS NULL THEN 'no_id'
            WHEN card_id NOT IN (SELECT uuid FROM current_payloads) THEN 'no_payload'
            ELSE 'no_series' END AS reason,
       coalesce(priced, 0) AS priced_reprints, fallback_id
FROM (FROM first_printings ANTI JOIN quoted_days ON card_id = uuid) AS dropped
LEFT JOIN reprints ON dropped.name IS NOT DISTINCT FROM reprints.name
