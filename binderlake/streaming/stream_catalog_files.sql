-- uses: first_per_name
SELECT * FROM first_per_name
