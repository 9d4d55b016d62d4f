FROM (
    SELECT source, {{utc(timestamp)}} AS timestamp, {{scrub(kingdom)}} AS kingdom,
        {{scrub(scientific_name)}} AS scientific_name
    FROM occurrences
)
WHERE coalesce(kingdom, scientific_name) IS NOT NULL
