SELECT source, {{utc(min(timestamp))}} AS first_arrival,
    CAST(row_number() OVER (ORDER BY min(timestamp) NULLS LAST, source) AS INTEGER) AS position
FROM occurrences WHERE source IS NOT NULL GROUP BY source
