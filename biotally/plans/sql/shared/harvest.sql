SELECT fetch_id, position, source AS topic, CAST(page AS BIGINT) * 300 AS page_offset,
    json_extract_string(doc, {{id_path}}) AS record_id, doc AS value
FROM {{published}} WHERE source = $1
