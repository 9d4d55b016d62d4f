SELECT slot AS window_start, slot + INTERVAL 2 MINUTE AS window_end, source, {{wide_measures}}
FROM (SELECT *, {{window(timestamp)}} AS slot FROM {{landed}}) GROUP BY slot, source
