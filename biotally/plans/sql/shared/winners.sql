-- For each message of the table docs and each field, the alias that supplies it.
aliases AS (
    SELECT field, unnest(names) AS alias, generate_subscripts(names, 1) AS preference
    FROM (VALUES
        ('kingdom', ['dwc:kingdom', 'kingdom', 'taxonkingdom', 'taxon_kingdom']),
        ('scientific_name', [
            'dwc:scientificname', 'scientificname', 'scientific_name', 'acceptedscientificname',
            'canonicalname', 'taxonname', 'species'
        ]),
        ('any_id', ['dwc:occurrenceid', 'key', 'id']),
        ('event_date', ['dwc:eventdate', 'eventdate']),
        ('latitude', ['dwc:decimallatitude', 'decimallatitude']),
        ('longitude', ['dwc:decimallongitude', 'decimallongitude']),
        ('country', ['dwc:countrycode', 'countrycode']),
        ('basis', ['dwc:basisofrecord', 'basisofrecord'])
    ) AS lists(field, names)
),
levels AS (
    SELECT message_id, false AS nested, doc FROM docs
    UNION ALL
    SELECT message_id, true, json_extract(doc, '/data') FROM docs
    WHERE json_type(doc, '/data') = 'OBJECT'
),
members AS (
    SELECT message_id, nested, lower(member.key) AS alias,
        {{scrub(member.value ->> '$')}} AS cleaned
    FROM levels, json_each(levels.doc) AS member
    QUALIFY row_number() OVER (
        PARTITION BY message_id, nested, lower(member.key) ORDER BY member.id DESC
    ) = 1
),
winners AS (
    SELECT * FROM members JOIN aliases USING (alias)
    WHERE cleaned IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id, field ORDER BY nested, preference) = 1
)
