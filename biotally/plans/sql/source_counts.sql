SELECT {{labels}}, source, count(*) AS record_count FROM {{windowed}} GROUP BY slot, source
