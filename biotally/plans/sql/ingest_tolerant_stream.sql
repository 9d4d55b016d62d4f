SELECT source, {{utc(timestamp)}} AS timestamp, kingdom, scientific_name FROM {{landed}}
