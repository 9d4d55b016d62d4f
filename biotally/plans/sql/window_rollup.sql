SELECT
    CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour, day) AS period_start, source, {{wide_measures}}
FROM (
    SELECT *, date_trunc('hour', slot) AS hour, date_trunc('day', slot) AS day
    FROM {{windowed}} WHERE source IS NOT NULL
)
GROUP BY GROUPING SETS ((hour, source), (hour), (day, source), (day), (source), ())
HAVING count(*) > 0
