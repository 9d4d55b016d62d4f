(
    -- The data lines of the table chosen, each split into fields beside its file's header.
    SELECT *, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS fields
    FROM (
        SELECT * EXCLUDE (content),
            list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines
        FROM chosen
    )
)
