WITH samples AS (
    SELECT host, timestamp, max(cpu_percent) AS load,
        lag(max(cpu_percent)) OVER in_time < 90
            OR timestamp - lag(timestamp) OVER in_time > INTERVAL 10 SECOND AS fresh
    FROM {{cpu_samples}} GROUP BY host, timestamp
    WINDOW in_time AS (PARTITION BY host ORDER BY timestamp)
)
SELECT host, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS sample_count,
    max(load) AS peak_percent
FROM (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY host ORDER BY timestamp) AS episode
    FROM samples
)
WHERE load >= 90 GROUP BY host, episode HAVING count(*) >= 3
