WITH counts AS (
    SELECT slot, source, count(*) AS records,
        lead(slot) OVER in_time - lag(slot) OVER in_time = INTERVAL 4 MINUTE AS steady
    FROM {{windowed}} WHERE source IS NOT NULL
    GROUP BY slot, source WINDOW in_time AS (PARTITION BY source ORDER BY slot)
)
SELECT source, CAST(sum(records) AS BIGINT) AS record_count, count(*) AS window_count,
    first(slot ORDER BY records DESC, slot) AS peak_start, max(records) / 120 AS peak_rate,
    avg(records) FILTER (steady) / 120 AS steady_rate
FROM counts GROUP BY source
