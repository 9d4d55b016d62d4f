SELECT source AS topic, {{utc(timestamp)}} AS timestamp,
    CAST(json_object('kingdom', kingdom, 'scientific_name', scientific_name) AS VARCHAR) AS value,
    kingdom, scientific_name
FROM occurrences WHERE source IN {{feeds}}
