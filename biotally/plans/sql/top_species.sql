SELECT slot AS window_start, source,
    CAST(row_number() OVER (
        PARTITION BY slot, source ORDER BY count(*) DESC, scientific_name
    ) AS INTEGER) AS position,
    scientific_name, count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY slot, source) AS share
FROM {{windowed}} WHERE source IS NOT NULL AND scientific_name IS NOT NULL
GROUP BY slot, source, scientific_name QUALIFY position <= 5
