SELECT host, window_start, first_sample, last_sample,
    CASE WHEN total_rise > 0 THEN 100 * (total_rise - idle_rise) / total_rise END AS cpu_percent
FROM {{tick_spans}}
