SELECT run_id, source, count(*) AS fetch_count,
    count(*) FILTER (size IS NULL) AS failed_count,
    count(*) FILTER (size = 0) AS empty_count,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS element_count,
    count(*) FILTER (size_before IS NULL AND page_before = page) AS retry_count,
    count(*) FILTER (size_before = 0 AND page = 0) AS wrap_count,
    {{utc(min(fetched_at))}} AS started_at, {{utc(max(fetched_at))}} AS ended_at
FROM (
    SELECT *, len(elements) AS size, lag(len(elements)) OVER run AS size_before,
        lag(page) OVER run AS page_before
    FROM {{answers}} WINDOW run AS (PARTITION BY run_id, source ORDER BY fetch_id)
)
GROUP BY run_id, source
