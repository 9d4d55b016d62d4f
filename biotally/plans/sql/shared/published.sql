(SELECT * FROM {{page_records}} WHERE source = 'gbif' OR page BETWEEN 0 AND 719)
