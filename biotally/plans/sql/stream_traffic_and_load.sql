WITH traffic AS (
    SELECT {{window(timestamp)}} AS window_start, count(*) AS messages,
        sum(octet_length(value)) AS bytes
    FROM feed_messages GROUP BY window_start
),
fleet AS (
    SELECT window_start, count(*) FILTER (total_rise > 0) AS hosts,
        sum(idle_rise) FILTER (total_rise > 0) / sum(total_rise) FILTER (total_rise > 0) AS idle
    FROM {{tick_spans}} GROUP BY window_start
)
SELECT window_start, coalesce(messages, 0) AS message_count,
    CAST(coalesce(bytes, 0) AS BIGINT) AS payload_bytes, coalesce(hosts, 0) AS host_count,
    100 * (1 - idle) AS cpu_percent
FROM traffic FULL JOIN fleet USING (window_start)
