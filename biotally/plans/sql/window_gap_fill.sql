WITH counts AS (
    SELECT slot, source, count(*) AS records
    FROM {{windowed}} WHERE source IN {{feeds}} GROUP BY ALL
),
grid AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 2 MINUTE)) AS slot
    FROM counts GROUP BY CAST(slot AS DATE)
),
series AS (
    SELECT slot, source, records,
        count(records) OVER (PARTITION BY source, CAST(slot AS DATE) ORDER BY slot) AS heard
    FROM (SELECT slot, unnest(['idigbio', 'gbif', 'obis']) AS source FROM grid)
    LEFT JOIN counts USING (slot, source)
)
SELECT slot AS window_start, source, coalesce(records, 0) AS record_count,
    CAST(count(*) FILTER (records IS NULL) OVER (
        PARTITION BY source, CAST(slot AS DATE), heard ORDER BY slot
    ) AS INTEGER) AS silent_windows
FROM series
