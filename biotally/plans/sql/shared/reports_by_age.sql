(
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY modified_at DESC, file_name DESC) AS age
    FROM report_files WHERE folder = $1 AND ends_with(file_name, '.csv')
)
