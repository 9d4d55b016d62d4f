WITH RECURSIVE names AS (
    SELECT scientific_name AS name, count(*) AS record_count
    FROM occurrences WHERE length(scientific_name) >= 12 GROUP BY ALL
),
shortened AS (
    SELECT name, spot, left(name, spot) || substring(name, spot + 2) AS rest
    FROM (SELECT name, unnest(range(length(name))) AS spot FROM names)
),
neighbours AS (
    SELECT x.name AS a, y.name AS b
    FROM shortened AS x JOIN shortened AS y USING (spot, rest) WHERE x.name <> y.name
    UNION SELECT name, rest FROM shortened WHERE rest IN (SELECT name FROM names)
    UNION SELECT rest, name FROM shortened WHERE rest IN (SELECT name FROM names)
),
reached AS (
    FROM neighbours
    UNION SELECT reached.a, neighbours.b FROM reached JOIN neighbours ON reached.b = neighbours.a
)
SELECT a AS scientific_name, own.record_count,
    first(b ORDER BY other.record_count DESC, b) AS preferred_name, count(*) AS cluster_size
FROM reached JOIN names AS own ON a = own.name JOIN names AS other ON b = other.name
GROUP BY a, own.record_count
