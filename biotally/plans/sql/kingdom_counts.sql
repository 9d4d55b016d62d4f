SELECT {{labels}}, {{kingdom_tallies(count)}} FROM {{windowed}} GROUP BY slot
