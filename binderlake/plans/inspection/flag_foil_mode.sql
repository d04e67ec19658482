-- uses: current_payloads, chosen_quotes
SELECT uuid, uuid NOT IN (SELECT uuid FROM chosen_quotes WHERE NOT is_foil_price) AS is_foil_price
FROM current_payloads
