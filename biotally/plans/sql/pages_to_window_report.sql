WITH docs AS (
    SELECT fetch_id || '/' || position AS message_id, source, {{window(fetched_at)}} AS slot, doc
    FROM {{published}} WHERE json_type(doc) = 'OBJECT'
),
{{fields}}
SELECT {{labels}}, source, {{wide_measures}}
FROM fields WHERE coalesce(kingdom, scientific_name) IS NOT NULL
GROUP BY slot, source ORDER BY slot, source
