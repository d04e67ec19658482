-- The first printings that have daily prices.
-- uses: first_printings, quoted_days
SELECT * FROM first_printings WHERE card_id IN (SELECT uuid FROM quoted_days)
