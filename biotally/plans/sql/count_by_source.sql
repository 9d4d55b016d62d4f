WITH chosen AS (SELECT * FROM {{reports_by_age('source_counts')}} WHERE age = 1)
SELECT site, {{text_field(window_start)}} AS window_start, {{text_field(window_end)}} AS window_end,
    {{text_field(source)}} || ' ' || {{text_field(record_count)}} AS line
FROM {{csv_lines}}
