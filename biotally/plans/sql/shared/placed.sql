(
    -- The landed rows with their coordinates as numbers, if they are on the globe.
    SELECT * EXCLUDE (latitude, longitude),
        CASE WHEN abs(y) <= 90 AND abs(x) <= 180 THEN y END AS latitude,
        CASE WHEN abs(y) <= 90 AND abs(x) <= 180 THEN x END AS longitude
    FROM (
        SELECT *, try_cast(regexp_extract(latitude, '^-?\d+(\.\d+)?(e-\d+)?$') AS DOUBLE) AS y,
            try_cast(regexp_extract(longitude, '^-?\d+(\.\d+)?(e-\d+)?$') AS DOUBLE) AS x
        FROM {{landed}}
    )
)
