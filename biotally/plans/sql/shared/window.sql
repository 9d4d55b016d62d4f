time_bucket(INTERVAL 2 MINUTE, {{utc($1)}}, TIMESTAMP '1970-01-01')
