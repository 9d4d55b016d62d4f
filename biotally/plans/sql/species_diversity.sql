WITH counts AS (
    SELECT date_trunc('hour', slot) AS hour_start, source, scientific_name, count(*) AS n
    FROM {{windowed}} WHERE source IS NOT NULL AND scientific_name IS NOT NULL GROUP BY ALL
)
SELECT hour_start, source, CAST(sum(n) AS BIGINT) AS record_count, count(*) AS richness,
    0 - sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson,
    count(*) + count(*) FILTER (n = 1) * (count(*) FILTER (n = 1) - 1)
        / (2 * (count(*) FILTER (n = 2) + 1)) AS chao1
FROM (SELECT *, n / sum(n) OVER (PARTITION BY hour_start, source) AS p FROM counts)
GROUP BY hour_start, source
