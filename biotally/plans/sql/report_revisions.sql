WITH chosen AS (
    SELECT * FROM {{reports_by_age('source_counts')}} WHERE age <= 2
    QUALIFY count(*) OVER (PARTITION BY site) = 2
),
counts AS (
    SELECT site, age, {{field(window_start)}} AS window_start, {{field(source)}} AS source,
        try_cast({{field(record_count)}} AS BIGINT) AS records
    FROM {{csv_lines}}
    WHERE len(fields) = len(header) AND regexp_full_match({{field(record_count)}}, '\d{1,15}')
)
SELECT site, window_start, source,
    max(records) FILTER (age = 2) AS old_count, max(records) FILTER (age = 1) AS new_count,
    CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed'
        ELSE 'revised' END AS change
FROM counts WHERE window_start || source IS NOT NULL
GROUP BY site, window_start, source HAVING old_count IS DISTINCT FROM new_count
