(
    SELECT message_id, source, timestamp,
        lower(trim(coalesce(lax ->> '/dwc:kingdom', lax ->> '/kingdom'), ' ')) AS kingdom,
        lower(trim(coalesce(lax ->> '/dwc:scientificName', lax ->> '/scientificname'), ' '))
            AS scientific_name
    FROM (SELECT *, coalesce(doc, {{object(replace(text, '''', '"'))}}) AS lax FROM {{subscribed}})
)
