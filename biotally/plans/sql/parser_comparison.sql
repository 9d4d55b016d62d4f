SELECT source, field,
    count(*) FILTER (old = new) AS same_count,
    count(*) FILTER (old <> new) AS different_count,
    count(old) FILTER (new IS NULL) AS strict_only,
    count(new) FILTER (old IS NULL) AS tolerant_only,
    count(*) FILTER (coalesce(old, new) IS NULL) AS neither_count
FROM (
    SELECT s.source, unnest(['kingdom', 'scientific_name']) AS field,
        unnest([s.kingdom, s.scientific_name]) AS old, unnest([t.kingdom, t.scientific_name]) AS new
    FROM {{strict}} AS s JOIN {{tolerant}} AS t USING (message_id)
)
GROUP BY source, field
