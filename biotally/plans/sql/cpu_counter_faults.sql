SELECT host, repeat_count, count(sampled) AS valid_count, samples - count(sampled) AS invalid_count,
    count(*) FILTER (total_rise < 0) AS reset_count,
    count(*) FILTER (total_rise = 0) AS stall_count,
    count(*) FILTER (idle_rise < 0 AND total_rise >= 0) AS idle_fall_count,
    count(*) FILTER (pause > INTERVAL 5 SECOND) AS gap_count
FROM (
    SELECT host, count(DISTINCT timestamp) AS samples, count(*) - samples AS repeat_count
    FROM cpu_counters GROUP BY host
)
LEFT JOIN {{tick_steps}} USING (host)
GROUP BY host, repeat_count, samples
