SELECT message_id, source, any_id AS record_id, event_date, country, basis FROM {{tolerant}}
