SELECT slot AS window_start, source, {{wide_measures}},
    CASE WHEN bool_and(new) THEN 'inserted' WHEN bool_or(new) THEN 'updated'
        ELSE 'unchanged' END AS change
FROM (
    SELECT slot, source, kingdom, scientific_name, false AS new FROM {{windowed}}
    UNION ALL
    SELECT {{window(timestamp)}}, source, kingdom, scientific_name, true FROM {{landed}}
)
WHERE source IS NOT NULL GROUP BY slot, source
