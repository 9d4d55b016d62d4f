(
    SELECT file_name[:-9] AS host, try_strptime(line[:19], '%Y-%m-%d %H:%M:%S') AS timestamp,
        try_cast(line[21:] AS DOUBLE) AS cpu_percent
    FROM (
        SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')) AS line
        FROM cpu_log_files WHERE ends_with(file_name, '_cpu.csv')
    )
    WHERE regexp_full_match(line, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,-?\d+(\.\d+)?')
        AND timestamp IS NOT NULL
)
