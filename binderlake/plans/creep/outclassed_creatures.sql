-- uses: dated_creatures, outclassing_pairs
SELECT card_id, print_date, count(better_id) AS outclassed_by,
       first(better_id ORDER BY days, better_id) AS first_better_id, min(days)::INT AS days_until
FROM dated_creatures LEFT JOIN outclassing_pairs ON card_id = worse_id
GROUP BY card_id, print_date
