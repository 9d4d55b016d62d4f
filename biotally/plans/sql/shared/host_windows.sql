(
    SELECT *,
        (SELECT count(*) FROM {{windowed}} AS landed WHERE landed.slot = hosts.slot) AS records
    FROM (
        SELECT {{window(timestamp)}} AS slot, host, count(*) AS samples,
            avg(cpu_percent) AS mean, max(cpu_percent) AS peak
        FROM {{cpu_samples}} WHERE cpu_percent BETWEEN 0 AND 100 GROUP BY ALL
    ) AS hosts
)
