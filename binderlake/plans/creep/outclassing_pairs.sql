-- Every pair in which the better card outclasses the worse one, spelled out for checking small tables.
-- uses: dated_creatures
SELECT worse.card_id AS worse_id, better.card_id AS better_id, better.print_date - worse.print_date AS days
FROM dated_creatures worse JOIN dated_creatures better USING (cmc, colors)
WHERE better.print_date > worse.print_date
  AND better.power >= worse.power
  AND better.toughness >= worse.toughness
  AND better.power + better.toughness > worse.power + worse.toughness
