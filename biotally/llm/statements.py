"""Reference DuckDB SQL implementations of selected jobs, used by the tests to verify results."""

URL_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(domain || prefix) DESC) = 1
"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT *, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM places WINDOW along AS (PARTITION BY number ORDER BY place)
), repeats AS (
    SELECT *, count(three) OVER (PARTITION BY number, three) > 1 AS repeated FROM windows
), coverage AS (
    SELECT *,
           bool_or(repeated) OVER (PARTITION BY number ORDER BY place ROWS 2 PRECEDING) AS covered
    FROM repeats
), by_word AS (
    SELECT number, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (covered) AS n_repeat_words,
           count(*) FILTER (NOT regexp_matches(word, '\p{L}')) AS n_letterless_words
    FROM docs LEFT JOIN coverage USING (number) GROUP BY number
), lines AS (
    SELECT * FROM (SELECT number, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), by_line AS (
    SELECT number, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (regexp_matches(line, '^[ \t-\r]*[-*•][ \t-\r]')) AS n_bullet_lines,
           count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t-\r]*$')) AS n_ellipsis_lines
    FROM docs LEFT JOIN lines USING (number) GROUP BY number
), measured AS (
    SELECT *, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM docs JOIN by_word USING (number) JOIN by_line USING (number)
), judged AS (
    SELECT *, (if(n_words < 50, 1, 0)
        + if(n_repeat_words * 2 > n_words, 2, 0)
        + if(n_symbols * 10 > n_words, 4, 0)
        + if(n_capitals * 5 > word_chars * 2, 8, 0)
        + if(n_dup_lines * 2 > n_lines, 16, 0)
        + if(word_chars < 3 * n_words OR word_chars > 12 * n_words, 32, 0)
        + if(n_letterless_words * 10 > n_words * 3, 64, 0)
        + if(n_bullet_lines * 10 > n_lines * 9, 128, 0)
        + if(n_ellipsis_lines * 10 > n_lines * 3, 256, 0))::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failures & 3) > 0 AS base_failed, failures = 0 AS kept, failures,
       concat_ws(',', if((failures & 1) > 0, 'too_short', NULL),
                 if((failures & 2) > 0, 'repeated_words', NULL),
                 if((failures & 4) > 0, 'symbols', NULL),
                 if((failures & 8) > 0, 'capitals', NULL),
                 if((failures & 16) > 0, 'repeated_lines', NULL),
                 if((failures & 32) > 0, 'word_length', NULL),
                 if((failures & 64) > 0, 'letterless_words', NULL),
                 if((failures & 128) > 0, 'bullet_lines', NULL),
                 if((failures & 256) > 0, 'trailing_off', NULL)) AS failed_rules,
       '2' AS policy
FROM judged
"""
