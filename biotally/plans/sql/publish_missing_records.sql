SELECT source, record_id, fetch_id, position,
    count(*) OVER (PARTITION BY source, record_id) AS times_fetched
FROM (SELECT *, {{record_id}} AS record_id FROM {{page_records}})
ANTI JOIN (SELECT source, {{record_id}} AS record_id FROM {{subscribed}}) USING (source, record_id)
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, record_id ORDER BY fetch_id DESC, position DESC) = 1
