SELECT * FROM card_types WHERE regexp_matches(types, '(?i)(^|[^\pL\pN_])creature($|[^\pL\pN_])')
