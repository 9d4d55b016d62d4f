(SELECT * FROM {{tolerant}} WHERE coalesce(kingdom, scientific_name) IS NOT NULL)
