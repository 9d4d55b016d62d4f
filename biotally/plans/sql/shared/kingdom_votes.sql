(
    SELECT scientific_name, kingdom AS vote, count(*) AS n FROM occurrences
    WHERE {{usable(scientific_name)}} AND {{usable(kingdom)}} GROUP BY ALL
)
