SELECT message_id, source, {{utc(timestamp)}} AS timestamp,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN NOT coalesce(json_valid(text), false) THEN 'malformed'
        WHEN doc IS NULL THEN 'not_object'
        ELSE 'unidentified'
    END AS reason,
    coalesce(octet_length(value), 0) AS payload_bytes
FROM {{tolerant}} WHERE coalesce(kingdom, scientific_name) IS NULL
