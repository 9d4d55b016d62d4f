SELECT {{window(timestamp)}} AS window_start, source, count(*) AS message_count,
    count(record_id) FILTER (delivery = 1) AS first_count,
    count(record_id) FILTER (delivery > 1) AS repeat_count,
    count(*) - count(record_id) AS no_id_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY source, record_id ORDER BY timestamp, message_id)
            AS delivery
    FROM (SELECT *, {{record_id}} AS record_id FROM {{subscribed}})
)
GROUP BY window_start, source
