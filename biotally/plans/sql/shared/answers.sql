(
    -- Every fetch, with the elements of its array; they are null if it failed.
    SELECT *,
        CASE WHEN status < 400 THEN {{object(body)}} END AS answer,
        CASE source WHEN 'idigbio' THEN json_extract(answer, '$.items[*]')
            ELSE json_extract(answer, '$.results[*]') END AS elements
    FROM feed_pages
)
