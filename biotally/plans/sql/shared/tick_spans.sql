(
    SELECT host, {{window(sampled)}} AS window_start,
        min(sampled) AS first_sample, max(sampled) AS last_sample,
        arg_max(idle, sampled) - arg_min(idle, sampled) AS idle_rise,
        arg_max(total, sampled) - arg_min(total, sampled) AS total_rise
    FROM {{ticks}} GROUP BY ALL
)
