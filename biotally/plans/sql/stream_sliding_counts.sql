SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, source,
    {{kingdom_tallies(records)}}, count(*) AS total_records
FROM (SELECT *, slot - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start FROM {{windowed}})
WHERE source IS NOT NULL GROUP BY window_start, source
