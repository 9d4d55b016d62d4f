(
    SELECT host, sampled, sampled - lag(sampled) OVER in_time AS pause,
        idle - lag(idle) OVER in_time AS idle_rise, total - lag(total) OVER in_time AS total_rise
    FROM {{ticks}} WINDOW in_time AS (PARTITION BY host ORDER BY sampled)
)
