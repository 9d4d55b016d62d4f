WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_objects
    FROM {{documents}} WHERE doc IS NOT NULL
),
members AS (
    SELECT topic, timestamp, topic_objects, member.key AS json_key, member.type AS kind
    FROM objects, json_each(objects.doc) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
)
SELECT topic, json_key, count(*) AS message_count, count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) / min(topic_objects) AS share,
    {{utc(min(timestamp))}} AS first_seen, {{utc(max(timestamp))}} AS last_seen
FROM members GROUP BY topic, json_key
