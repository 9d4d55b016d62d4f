CASE WHEN json_type(doc, $1) = 'VARCHAR' THEN doc ->> $1 END
