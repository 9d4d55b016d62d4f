SELECT try_cast(regexp_extract(event_date, '^[1-9]\d{3}') AS INTEGER) AS observed_year, source,
    {{wide_measures}}
FROM {{landed}} GROUP BY observed_year, source
