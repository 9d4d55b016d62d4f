CASE WHEN try(json_type($1)) = 'OBJECT' THEN $1 END
