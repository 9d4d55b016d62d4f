WITH breaks AS (
    SELECT topic AS source, sent,
        sent - lag(sent) OVER (PARTITION BY topic ORDER BY sent) > INTERVAL 2 MINUTE
            AS after_silence
    FROM (SELECT topic, {{utc(timestamp)}} AS sent FROM feed_messages WHERE topic IN {{feeds}})
)
SELECT source, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS message_count
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY source ORDER BY sent) AS session
    FROM breaks
)
GROUP BY source, session
