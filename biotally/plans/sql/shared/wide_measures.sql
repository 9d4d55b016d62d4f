{{kingdom_tallies(records)}},
count(DISTINCT scientific_name) AS unique_species,
count(*) AS total_records
