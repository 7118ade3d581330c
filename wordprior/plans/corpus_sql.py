"""DuckDB reference queries for :mod:`wordprior.plans.corpus`."""

from wordprior.plans.common_sql import (
    LATEST_TEXTS,
    LINE_PATTERN,
    TEST_DOCS,
    TOKENS,
    TRAIN_DOCS,
    LATEST_LABELS,
    WORDS,
)

SCAN_TEXT_LINES = """
SELECT 'train' AS corpus, value FROM train_lines UNION ALL SELECT 'test', value FROM test_lines"""

PARSE_LABELED_LINES = (
    f"WITH {TRAIN_DOCS} SELECT line_id, doc_id, label, text FROM train_docs"
)

INGEST_LABELED_LINES = f"""
WITH {TRAIN_DOCS}, {TEST_DOCS}
SELECT 'train' AS corpus, doc_id, label, text FROM train_docs
UNION ALL SELECT 'test', doc_id, label, text FROM test_docs"""

VALIDATE_CORPUS_LINES = f"""
WITH {TRAIN_DOCS},
lines AS (
    SELECT *, regexp_extract(value, {LINE_PATTERN}, 2) AS label, regexp_extract(value, {LINE_PATTERN}, 3) AS text
    FROM (SELECT 'train' AS corpus, * FROM train_lines UNION ALL SELECT 'test', * FROM test_lines)),
judged AS (
    SELECT *, CASE WHEN replace(value, ' ', '') = '' THEN 'blank'
                   WHEN NOT contains(value, ',') THEN 'no_comma'
                   WHEN NOT regexp_matches(value, {LINE_PATTERN}) THEN 'no_colon'
                   WHEN starts_with(value, ':') THEN 'empty_id'
                   WHEN label = '' THEN 'empty_label'
                   WHEN label NOT IN (SELECT label FROM train_docs) THEN 'untrained_label'
                   WHEN len({WORDS}) = 0 THEN 'no_words'
                   ELSE 'ok' END AS status
    FROM lines)
SELECT corpus, source, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM judged GROUP BY ALL"""

EXPORT_LABELED_LINES = rf"""
WITH {LATEST_TEXTS}, {LATEST_LABELS}
SELECT doc_id, doc_id || ':' || truths.label || ',' || text AS value
FROM latest_texts JOIN truths USING (doc_id) WHERE NOT regexp_matches(truths.label, '[,\r\n]')"""

DOC_LABELS = f"WITH {TEST_DOCS} SELECT line_id, doc_id, label FROM test_docs"

TRAIN_TOKENS = f"""
WITH {TRAIN_DOCS}
SELECT line_id, doc_id, unnest(range(len(words)))::INT AS pos, unnest(words) AS word
FROM (SELECT *, {WORDS} AS words FROM train_docs)"""

DOC_DISTINCT_WORDS = f"""
WITH {TRAIN_DOCS} SELECT DISTINCT line_id, doc_id, unnest({WORDS}) AS word FROM train_docs"""

CLASS_WORD_PAIRS = f"""
WITH {TRAIN_DOCS} SELECT DISTINCT line_id, label, unnest({WORDS}) AS word FROM train_docs"""

SCORE_TOKENS = f"""
WITH {TEST_DOCS}
SELECT line_id, doc_id, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token
FROM (SELECT *, {TOKENS} AS tokens FROM test_docs)"""
