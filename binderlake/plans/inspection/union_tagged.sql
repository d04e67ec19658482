SELECT CASE WHEN year(print_date) < 2020 THEN 'pre-2020' ELSE 'post-2020' END AS era, card_id, print_date
FROM card
WHERE print_date IS NOT NULL
