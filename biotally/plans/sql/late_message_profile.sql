SELECT topic, partition_id, count(*) AS message_count,
    count(*) FILTER (mark > sent) AS late_count,
    count(*) FILTER (mark > sent + INTERVAL 10 MINUTE) AS very_late_count,
    count(*) FILTER (mark >= {{window(sent)}} + INTERVAL 2 MINUTE) AS missed_window_count,
    max(epoch_us(mark) - epoch_us(sent)) / 1e6 AS max_lateness_seconds
FROM (
    SELECT topic, partition_id, {{utc(timestamp)}} AS sent,
        max({{utc(timestamp)}}) OVER (PARTITION BY topic, partition_id ORDER BY message_id) AS mark
    FROM feed_messages
)
GROUP BY topic, partition_id
