-- uses: union_tagged
SELECT era, count(*) AS cards, min(print_date) AS earliest, max(print_date) AS latest FROM union_tagged GROUP BY era
