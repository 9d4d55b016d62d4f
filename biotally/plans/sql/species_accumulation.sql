SELECT * FROM {{discovery_curve(source IS NOT NULL)}}
