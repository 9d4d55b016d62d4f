WITH top AS (
    SELECT topic, member.key AS path, member.value AS item, member.type AS kind
    FROM {{documents}} AS messages, json_each(messages.doc) AS member
),
items AS (
    FROM top
    UNION ALL
    SELECT topic, objects.path || '.' || member.key, member.value, member.type
    FROM (FROM top WHERE kind = 'OBJECT') AS objects, json_each(objects.item) AS member
),
known AS (SELECT DISTINCT {{scrub(scientific_name)}} AS name FROM occurrences)
SELECT topic, path, count(cleaned) AS value_count, count(name) AS match_count,
    match_count / value_count AS match_share
FROM (SELECT *, {{scrub(item ->> '$')}} AS cleaned FROM items WHERE kind = 'VARCHAR')
LEFT JOIN known ON cleaned = name
GROUP BY topic, path HAVING match_count > 0
