WITH RECURSIVE links AS {{synonym_links}},
edges AS (SELECT name AS a, target AS b FROM links UNION SELECT target, name FROM links),
reached AS (
    FROM edges UNION SELECT reached.a, edges.b FROM reached JOIN edges ON reached.b = edges.a
)
SELECT a AS scientific_name, min(b) AS group_name, count(*) AS group_size FROM reached GROUP BY a
