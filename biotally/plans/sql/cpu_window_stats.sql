SELECT slot AS window_start, count(*) AS host_count, CAST(sum(samples) AS BIGINT) AS sample_count,
    avg(mean) AS mean_percent, max(peak) AS max_percent,
    first(host ORDER BY peak DESC, host) AS peak_host, min(records) AS record_count
FROM {{host_windows}} GROUP BY slot
