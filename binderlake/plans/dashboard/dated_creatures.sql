-- The creatures with a print date and whole stats.
-- uses: card_wide, whole_stats
SELECT card_id, name, text, print_date, cmc, coalesce(colors, '') AS colors, p.whole AS power, t.whole AS toughness
FROM card_wide JOIN whole_stats p ON power = p.stat JOIN whole_stats t ON toughness = t.stat
WHERE print_date IS NOT NULL AND regexp_matches(types, '(?i)(^|[^\pL\pN_])creature($|[^\pL\pN_])')
