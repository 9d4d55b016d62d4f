SELECT scientific_name, event_date[:10] AS event_day, latitude, longitude,
    count(DISTINCT (source, record_id)) AS record_count, count(DISTINCT source) > 1 AS across_feeds,
    first(source ORDER BY timestamp, source) AS first_source,
    first(record_id ORDER BY timestamp, source, record_id) AS first_record_id
FROM (SELECT *, {{record_id}} AS record_id FROM {{placed}})
WHERE scientific_name IS NOT NULL AND latitude IS NOT NULL AND record_id IS NOT NULL
    AND regexp_matches(event_date, '^[1-9]\d{3}-\d\d-\d\d')
GROUP BY scientific_name, event_day, latitude, longitude HAVING record_count > 1
