SELECT *, 4 AS color_count FROM card_mana WHERE len(string_split(color_id, ',')) = 4
