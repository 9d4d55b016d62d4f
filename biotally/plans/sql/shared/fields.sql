-- The table docs with the fields that the tolerant parser finds.
{{winners}},
fields AS (
    SELECT * FROM docs LEFT JOIN (
        SELECT message_id,
            min(cleaned) FILTER (field = 'kingdom') AS kingdom,
            min(cleaned) FILTER (field = 'scientific_name') AS scientific_name,
            min(cleaned) FILTER (field = 'any_id') AS any_id,
            min(cleaned) FILTER (field = 'event_date') AS event_date,
            min(cleaned) FILTER (field = 'latitude') AS latitude,
            min(cleaned) FILTER (field = 'longitude') AS longitude,
            min(cleaned) FILTER (field = 'country') AS country,
            min(cleaned) FILTER (field = 'basis') AS basis
        FROM winners GROUP BY message_id
    ) USING (message_id)
)
