(
    -- The distinct valid counter samples.
    SELECT DISTINCT host, {{utc(timestamp)}} AS sampled,
        try_cast(words[5] AS BIGINT) + try_cast(words[6] AS BIGINT) AS idle,
        list_sum(try_cast(words[2:] AS BIGINT[])) AS total
    FROM (SELECT *, regexp_split_to_array({{strip(line)}}, '{{space}}+') AS words FROM cpu_counters)
    WHERE len(words) > 5
        AND list_bool_and(list_transform(words[2:], lambda w: regexp_full_match(w, '\d{1,15}')))
)
