(
    SELECT {{scrub(filed)}} AS name, {{scrub(accepted)}} AS target
    FROM (
        SELECT {{string_at('/acceptedScientificName')}} AS accepted,
            coalesce(
                {{string_at('/dwc:scientificName')}},
                {{string_at('/scientificName')}},
                {{string_at('/scientificname')}}
            ) AS filed
        FROM {{documents}}
    )
    WHERE name <> target
)
