SELECT source, kingdom, count(*) AS record_count, count(DISTINCT scientific_name) AS species_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
    coalesce(kingdom IN ('plantae', 'animalia', 'fungi'), false) AS reported
FROM occurrences WHERE source IS NOT NULL GROUP BY source, kingdom
