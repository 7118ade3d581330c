"""DuckDB SQL equivalents of the :mod:`wordprior.llm.queries` reports that SQL can express."""

_TEXTS_CTE = """texts AS (
    SELECT doc_id, coalesce(max(text), '') AS text
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id)"""

LINE_DEDUP = rf"""
WITH {_TEXTS_CTE},
lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM texts)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
              AND doc_id < max(doc_id) OVER alike AS dropped
    FROM keyed WINDOW alike AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

PASSAGE_DEDUP = rf"""
WITH {_TEXTS_CTE},
split AS (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS pieces FROM texts),
words AS (
    SELECT doc_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
starts AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def _words(table: str) -> str:
    unspaced_script_pattern = (
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
    )
    spaced_text_expr = (
        rf"regexp_replace(lower(text), '{unspaced_script_pattern}', ' \0 ', 'g')"
    )
    return rf"SELECT *, regexp_extract_all({spaced_text_expr}, '[\pL\pM\pN]+') AS words FROM {table}"


def _shingles_sql(table: str, key: str) -> str:
    return f"""
    SELECT DISTINCT {key},
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN range(1, len(words) - width + 2)]) AS shingle
    FROM {table}"""


BENCHMARK_CONTAMINATION = f"""
WITH {_TEXTS_CTE},
items AS (
    SELECT *, least(len(words), 5) AS width FROM ({_words("benchmark")}) WHERE len(words) > 0),
searched AS (SELECT * FROM ({_words("texts")}) CROSS JOIN (SELECT DISTINCT width FROM items)),
sought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, text) AS n_shingles
    FROM ({_shingles_sql("items", "item_id, text")}))
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, n_shared / n_shingles AS containment
FROM ({_shingles_sql("searched", "doc_id")}) JOIN sought USING (shingle)
GROUP BY doc_id, item_id, text, n_shingles HAVING 5 * n_shared >= 4 * n_shingles"""
