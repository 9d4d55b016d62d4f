SELECT scientific_name, count(*) AS kingdom_count, CAST(sum(n) AS BIGINT) AS record_count,
    first(vote ORDER BY n DESC, vote) AS main_kingdom,
    CAST(sum(n) - max(n) AS BIGINT) AS minority_count
FROM {{kingdom_votes}} GROUP BY scientific_name HAVING count(*) > 1
