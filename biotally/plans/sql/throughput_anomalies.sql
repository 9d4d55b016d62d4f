SELECT slot AS window_start, source, record_count, median(record_count) OVER recent AS baseline,
    CASE WHEN record_count > 2 * baseline THEN 'surge'
        WHEN record_count < baseline / 2 THEN 'slump' END AS kind
FROM (
    SELECT slot, source, count(*) AS record_count
    FROM {{windowed}} WHERE source IN {{feeds}} GROUP BY ALL
)
WINDOW recent AS (
    PARTITION BY source ORDER BY slot
    RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND INTERVAL 2 MINUTE PRECEDING
)
QUALIFY count(*) OVER recent >= 3 AND kind IS NOT NULL
