SELECT {{clock_labels}}, source, {{wide_measures}}
FROM {{windowed}} WHERE source IS NOT NULL
GROUP BY slot, source ORDER BY window_start, source, slot
