SELECT CAST({{utc(timestamp)}} AS DATE) AS arrival_date, source, count(*) AS row_count,
    count(scientific_name) AS named_count, count(kingdom) AS kingdom_count,
    {{utc(min(timestamp))}} AS first_arrival, {{utc(max(timestamp))}} AS last_arrival
FROM occurrences GROUP BY arrival_date, source
