WITH versions AS (
    FROM (SELECT *, {{record_id}} AS record_id FROM {{landed}}) WHERE record_id IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY source, record_id, timestamp)
)
SELECT source, record_id, {{utc(timestamp)}} AS changed_at, message_id,
    lag(kingdom) OVER history AS old_kingdom, kingdom AS new_kingdom,
    lag(scientific_name) OVER history AS old_name, scientific_name AS new_name
FROM versions WINDOW history AS (PARTITION BY source, record_id ORDER BY timestamp)
QUALIFY row_number() OVER history > 1
    AND (old_kingdom IS DISTINCT FROM new_kingdom OR old_name IS DISTINCT FROM new_name)
