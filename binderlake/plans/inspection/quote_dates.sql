-- uses: chosen_quotes
SELECT DISTINCT uuid, date FROM chosen_quotes
