SELECT source, {{utc(timestamp)}} AS timestamp, kingdom, scientific_name
FROM {{strict}} WHERE coalesce(kingdom, scientific_name) IS NOT NULL
