CASE WHEN json_type(doc, {{id_path}}) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    THEN nullif(json_extract_string(doc, {{id_path}}), '') END
