WITH sets AS (
    SELECT CAST(slot AS DATE) AS arrival_date, source, list(DISTINCT scientific_name) AS names
    FROM {{windowed}} WHERE source IS NOT NULL AND scientific_name IS NOT NULL GROUP BY ALL
)
SELECT arrival_date, a.source AS source_a, b.source AS source_b,
    len(a.names) AS species_a, len(b.names) AS species_b,
    len(list_intersect(a.names, b.names)) AS shared_species,
    len(list_intersect(a.names, b.names)) / list_unique(a.names || b.names) AS jaccard
FROM sets AS a JOIN sets AS b USING (arrival_date) WHERE a.source < b.source
