SELECT {{clock_labels}}, source, {{wide_measures}}
FROM (SELECT *, {{window(timestamp)}} AS slot FROM {{landed}})
GROUP BY slot, source ORDER BY window_start, source, slot
