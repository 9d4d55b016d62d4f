WITH ratios AS (
    SELECT host, sampled, sign(total_rise - idle_rise) * sign(total_rise) AS direction,
        abs(total_rise - idle_rise) * 10000 AS above, nullif(abs(total_rise), 0) AS below,
        above // below AS whole, 2 * (above % below) AS twice_rest
    FROM {{tick_steps}} WHERE total_rise IS NOT NULL
)
SELECT host, sampled AS timestamp,
    coalesce(direction * (
        whole + CAST(twice_rest > below OR (twice_rest = below AND whole % 2 = 1) AS INTEGER)
    ) / 100, 0) AS cpu_percent
FROM ratios
