(
    SELECT *, CAST(CASE source WHEN 'idigbio' THEN json_extract(element, '/data')
        ELSE coalesce(element, 'null') END AS VARCHAR) AS doc
    FROM (
        SELECT fetch_id, run_id, source, page, fetched_at, unnest(elements) AS element,
            CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
        FROM {{answers}} WHERE source IN {{feeds}}
    )
    WHERE source <> 'idigbio' OR (json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0)
)
