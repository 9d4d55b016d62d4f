WITH chosen AS (
    SELECT * FROM report_files WHERE folder = 'final' AND file_name = 'per_source_window_counts.csv'
)
SELECT site, window_start, window_end, source,
    CAST(plants AS BIGINT) AS plant_records, CAST(animals AS BIGINT) AS animal_records,
    CAST(fungi AS BIGINT) AS fungi_records, CAST(names AS BIGINT) AS unique_species,
    CAST(total AS BIGINT) AS total_records
FROM {{wide_lines('(\d{1,18},){5}')}}
WHERE complete
    AND source <> ''
    AND regexp_full_match(window_start || ',' || window_end || ',', '(([01]\d|2[0-3]):[0-5]\d,){2}')
