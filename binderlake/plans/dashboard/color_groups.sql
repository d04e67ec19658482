-- Each card's number of colors and its label.
SELECT card_id, color_id,
       (CASE WHEN trim(color_id, ' ') <> '' THEN len(string_split(color_id, ',')) ELSE 0 END)::INT AS color_count,
       CASE color_count WHEN 0 THEN 'Colorless' WHEN 1 THEN 'Mono-colored' ELSE color_count || ' colors' END
           AS color_amount
FROM card_mana
