(
    SELECT site, file_name, {{field(window_start)}} AS window_start,
        {{field(window_end)}} AS window_end, {{field(source)}} AS source,
        {{field(plant_records)}} AS plants, {{field(animal_records)}} AS animals,
        {{field(fungi_records)}} AS fungi, {{field(unique_species)}} AS names,
        {{field(total_records)}} AS total, len(fields) = len(header) AS complete
    FROM {{csv_lines}}
    WHERE window_start || window_end || source IS NOT NULL
        AND regexp_full_match(concat_ws(',', plants, animals, fungi, names, total) || ',', $1)
)
