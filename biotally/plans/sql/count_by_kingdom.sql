WITH chosen AS (SELECT * FROM {{reports_by_age('kingdom_counts')}} WHERE age = 1)
SELECT site, {{text_field(window_start)}} AS window_start, {{text_field(window_end)}} AS window_end,
    unnest([1, 2, 3]) AS ordinal,
    unnest([
        'plantae ' || {{text_field(plant_count)}},
        'animalia ' || {{text_field(animal_count)}},
        'fungi ' || {{text_field(fungi_count)}}
    ]) AS line
FROM {{csv_lines}}
