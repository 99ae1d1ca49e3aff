"""Brute-force DuckDB reference queries for two of the corpus jobs."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS s
        FROM placed QUALIFY i <= greatest(n - 4, 1)
    ),
    sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

BASE_QUALITY_METRICS = rf"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("coalesce(text, '')")} AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: len({_WORDS.format("l")}) > 0) AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded),
    windows AS (
        SELECT doc_id, i,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS w
        FROM placed QUALIFY i <= n - 7
    ),
    repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
    covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM worded LEFT JOIN covered USING (doc_id)
"""
