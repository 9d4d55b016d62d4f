SELECT {{labels}}, source, {{kingdom_tallies(count)}},
    count(DISTINCT scientific_name) AS species_count
FROM {{windowed}} WHERE source IS NOT NULL
GROUP BY slot, source ORDER BY slot, source
