WITH majorities AS (
    SELECT scientific_name AS name, vote FROM {{kingdom_votes}}
    QUALIFY 2 * n > sum(n) OVER (PARTITION BY scientific_name)
)
SELECT source, {{utc(timestamp)}} AS timestamp, coalesce(vote, kingdom) AS kingdom, scientific_name,
    vote IS NOT NULL AS filled
FROM occurrences
LEFT JOIN majorities ON name = CASE WHEN NOT {{usable(kingdom)}} THEN scientific_name END
