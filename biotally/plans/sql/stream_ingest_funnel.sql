SELECT {{window(timestamp)}} AS window_start, source, count(*) AS received,
    count(*) - count(doc) AS unparsable,
    count(doc) - count(coalesce(kingdom, scientific_name)) AS unidentified,
    count(coalesce(kingdom, scientific_name)) AS landed
FROM {{tolerant}} GROUP BY window_start, source
