WITH missing AS (
    SELECT DISTINCT run_id, source, unnest(range(720)) AS page
    FROM feed_pages WHERE source IN ('idigbio', 'obis')
    EXCEPT
    SELECT run_id, source, page FROM {{answers}} WHERE elements IS NOT NULL
)
SELECT run_id, source, CAST(min(page) AS INTEGER) AS first_page,
    CAST(max(page) AS INTEGER) AS last_page, min(page) * 300 AS first_offset
FROM (
    SELECT *, page - row_number() OVER (PARTITION BY run_id, source ORDER BY page) AS stretch
    FROM missing
)
GROUP BY run_id, source, stretch
