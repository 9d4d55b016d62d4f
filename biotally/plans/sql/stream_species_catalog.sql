SELECT scientific_name, count(*) AS record_count,
    {{utc(min(timestamp))}} AS first_seen, {{utc(max(timestamp))}} AS last_seen,
    coalesce(string_agg(DISTINCT source, ',' ORDER BY source), '') AS sources
FROM occurrences WHERE scientific_name IS NOT NULL GROUP BY scientific_name
