SELECT host, date_trunc('minute', timestamp) AS window_start, count(*) AS sample_count,
    min(cpu_percent) AS min_percent, avg(cpu_percent) AS mean_percent,
    max(cpu_percent) AS max_percent
FROM ({{cpu_series}}) GROUP BY host, window_start
