WITH moves AS (
    SELECT fetch_id, arg_max(coalesce(doc ->> '/id', ''), position) AS move
    FROM {{page_records}} WHERE json_exists(doc, '/id') GROUP BY fetch_id
),
cursors AS (
    SELECT fetch_id, run_id, page,
        nullif(last_value(move IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY fetch_id), '')
            AS cursor_after
    FROM feed_pages LEFT JOIN moves USING (fetch_id) WHERE source = 'obis'
)
SELECT fetch_id, run_id, page,
    lag(cursor_after) OVER (PARTITION BY run_id ORDER BY fetch_id) AS cursor_before, cursor_after
FROM cursors
