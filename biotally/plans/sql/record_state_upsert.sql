SELECT source, record_id, message_id, min({{utc(timestamp)}}) OVER record AS first_seen,
    {{utc(timestamp)}} AS last_seen, count(*) OVER record AS delivery_count,
    kingdom, scientific_name
FROM (SELECT *, {{record_id}} AS record_id FROM {{landed}}) WHERE record_id IS NOT NULL
WINDOW record AS (PARTITION BY source, record_id)
QUALIFY row_number() OVER (record ORDER BY timestamp DESC, message_id DESC) = 1
