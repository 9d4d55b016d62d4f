SELECT CAST(floor(if(latitude = 90, 89, latitude) / 10) * 10 AS INTEGER) AS south,
    CAST(floor(if(longitude = 180, 179, longitude) / 10) * 10 AS INTEGER) AS west,
    source, {{wide_measures}}
FROM {{placed}} GROUP BY south, west, source
