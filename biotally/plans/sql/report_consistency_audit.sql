WITH chosen AS (SELECT * FROM report_files WHERE folder = 'final'),
good AS (SELECT * EXCLUDE (complete) FROM {{wide_lines('(\d{1,15},){5}')}}),
combined AS (
    SELECT * REPLACE (source || '_table.csv' AS file_name)
    FROM good WHERE file_name = 'per_source_window_counts.csv'
),
exported AS (SELECT * FROM good WHERE ends_with(file_name, '_table.csv')),
findings AS (
    SELECT site, file_name, 'combined' AS kind FROM combined
    UNION ALL SELECT site, file_name, 'missing' FROM (FROM combined EXCEPT ALL FROM exported)
    UNION ALL SELECT site, file_name, 'extra' FROM (FROM exported EXCEPT ALL FROM combined)
    UNION ALL SELECT site, file_name, 'impossible' FROM combined
    WHERE try(greatest(plants::BIGINT + animals::BIGINT + fungi::BIGINT, names::BIGINT))
        > try(total::BIGINT)
),
audited AS (
    SELECT site, source, source || '_table.csv' AS file_name
    FROM chosen, (VALUES ('idigbio'), ('gbif'), ('obis')) AS feeds(source)
    WHERE chosen.file_name = 'per_source_window_counts.csv'
)
SELECT site, source, count(folder) > 0 AS file_present,
    count(*) FILTER (kind = 'combined') AS combined_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'extra') AS extra_rows,
    count(*) FILTER (kind = 'impossible') AS impossible_rows
FROM audited LEFT JOIN chosen USING (site, file_name) LEFT JOIN findings USING (site, file_name)
GROUP BY site, source
