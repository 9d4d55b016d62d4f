WITH chosen AS (SELECT * FROM {{reports_by_age('species_counts')}} WHERE age = 1)
SELECT site, {{text_field(window_start)}} AS window_start, {{text_field(window_end)}} AS window_end,
    'species ' || {{text_field(species)}} AS line
FROM {{csv_lines}}
