-- A first run takes the whole log as one batch, so no message is late.
SELECT slot AS window_start, slot + INTERVAL 2 MINUTE AS window_end, topic,
    count(*) AS message_count
FROM (SELECT topic, {{window(timestamp)}} AS slot FROM feed_messages)
WHERE slot + INTERVAL 12 MINUTE <= (SELECT {{utc(max(timestamp))}} FROM feed_messages)
GROUP BY slot, topic
