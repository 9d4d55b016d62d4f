SELECT source, {{utc(timestamp)}} AS timestamp, kingdom, scientific_name
FROM occurrences WHERE source IN ('gbif', 'obis')
