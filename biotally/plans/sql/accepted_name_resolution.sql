WITH RECURSIVE successors AS (
    SELECT name, target FROM {{synonym_links}} GROUP BY name, target
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, target) = 1
),
walks AS (
    SELECT name, target, [name] AS visited FROM successors
    UNION ALL
    SELECT walks.name, successors.target, list_append(visited, successors.name)
    FROM walks JOIN successors ON walks.target = successors.name
    WHERE NOT list_contains(visited, successors.name)
),
ended AS (FROM walks WHERE target NOT IN (SELECT name FROM successors))
SELECT name AS scientific_name, ended.target AS accepted_name,
    CAST(len(visited) AS INTEGER) AS hops, ended.target IS NULL AS circular
FROM successors LEFT JOIN ended USING (name)
