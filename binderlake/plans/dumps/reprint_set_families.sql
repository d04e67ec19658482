-- uses: catalog_printings
WITH RECURSIVE links AS (
    SELECT DISTINCT set_code, name
    FROM catalog_printings
    WHERE name <> '' AND NOT coalesce(list_contains(super_types, 'Basic'), false)
), ties AS (
    SELECT DISTINCT a.set_code AS here, b.set_code AS there FROM links a JOIN links b USING (name)
), reachable(set_code, other) AS (
    SELECT DISTINCT set_code, set_code FROM catalog_printings
    UNION
    SELECT set_code, there FROM reachable JOIN ties ON other = here
), members AS (
    SELECT set_code, min(other) AS family, count(*) AS family_sets FROM reachable GROUP BY set_code
), families AS (
    SELECT family, count(DISTINCT name) AS family_names FROM members LEFT JOIN links USING (set_code) GROUP BY family
)
SELECT set_code, family, family_sets, family_names FROM members JOIN families USING (family)
