WITH spellings AS (
    SELECT scientific_name, count(*) AS n,
        regexp_split_to_array({{strip(lower(scientific_name))}}, '{{space}}+') AS words
    FROM occurrences GROUP BY scientific_name
)
SELECT words[1] || ' ' || words[2] AS binomial, CAST(sum(n) AS BIGINT) AS record_count,
    count(*) AS spelling_count,
    first(scientific_name ORDER BY n DESC, scientific_name) AS commonest_spelling
FROM spellings
WHERE regexp_full_match(binomial, '[a-z]{2,} [a-z]{2,}') AND NOT list_contains(words, chr(215))
GROUP BY binomial
