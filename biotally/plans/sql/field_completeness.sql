SELECT slot AS window_start, source, count(*) AS record_count,
    count(*) - count(scientific_name) AS null_names,
    count(scientific_name) - count({{scrub(scientific_name)}}) AS placeholder_names,
    count(*) - count(kingdom) AS null_kingdoms,
    count(kingdom) - count({{scrub(kingdom)}}) AS placeholder_kingdoms,
    count({{scrub(scientific_name)}}) = 0 AS names_lost
FROM {{windowed}} WHERE source IS NOT NULL GROUP BY slot, source
