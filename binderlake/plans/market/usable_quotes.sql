-- uses: judged_quotes
SELECT * FROM judged_quotes WHERE outcome IN ('accepted', 'other_store', 'other_path')
