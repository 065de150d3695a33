"""DuckDB SQL equivalents of the exactly specified columns in ``llm.queries``."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_HAS_WORD_SQL = r"regexp_matches(line, '[^\x20\x09-\x0D]')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

TEXTS_WITHOUT_REPEATED_LINES = f"""
    WITH lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)),
    windows AS (
        SELECT doc_id, number, lead(number, 2) OVER own AS last_number,
               [line, lead(line, 1) OVER own, lead(line, 2) OVER own] AS content
        FROM lines WHERE {_HAS_WORD_SQL}
        WINDOW own AS (PARTITION BY doc_id ORDER BY number) QUALIFY last_number IS NOT NULL),
    covered AS (
        SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS gone
        FROM (FROM windows
              QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1)),
    rebuilt AS (
        SELECT doc_id, count(gone) AS n_removed_lines,
               coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
        FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id)
    SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM documents LEFT JOIN rebuilt USING (doc_id)"""

REPETITION_COUNTS = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
               [line FOR line IN string_split(whole, chr(10)) IF {_HAS_WORD_SQL}] AS lines
        FROM documents),
    runs AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts)
        QUALIFY len(run) = 5),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n FROM (
            SELECT doc_id, unnest(range(place, place + 5)) AS covered
            FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)"""

SIMILARITY_COMPONENTS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS_SQL} AS words
        FROM (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM texts)
        QUALIFY place <= greatest(n - 2, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY 1, 2)
        JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE one <> other AND 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON target = one)
    SELECT doc_id, n_shingles, min(target) AS component_id,
           (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

SITE_RULE_MATCHES = f"""
    WITH parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    rules(site, below) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
    SELECT page_id, host, path, arg_max(site || below, length(site || below)) AS rule
    FROM parts LEFT JOIN rules ON suffix('.' || host, '.' || site) AND prefix(path, below)
    GROUP BY page_id, host, path"""
