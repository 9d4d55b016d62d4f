(
    SELECT slot AS window_start, source, count(*) FILTER (debut) AS new_species,
        CAST(sum(count(*) FILTER (debut)) OVER so_far AS BIGINT) AS cumulative_species,
        CAST(sum(count(*)) OVER so_far AS BIGINT) AS cumulative_records
    FROM (
        SELECT *, scientific_name IS NOT NULL
            AND row_number() OVER (PARTITION BY source, scientific_name ORDER BY slot) = 1 AS debut
        FROM {{windowed}} WHERE $1
    )
    GROUP BY slot, source WINDOW so_far AS (PARTITION BY source ORDER BY slot)
)
