"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

The SQL reads the warehouse tables as views of the same names. It is written for clarity, not for
speed: it joins every token to every class and trains every model from scratch.
"""

from __future__ import annotations

LINE_PATTERN = "'(?s)^([^:,]*):([^,]*),(.*)$'"
WORDS = r"list_filter(regexp_split_to_array(text, '[ \t\n\r\f]'), lambda w: w <> '')"
TOKENS = """CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []
                 ELSE string_split(rtrim(text, ' '), ' ') END"""
SINGLE_LINE_TEXT = r"regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g')"
BEST_FIRST_ORDER = "round(score, 6) DESC, label"
N_TOTAL_AND_CORRECT = """count(predicted) AS n_total,
                         count(*) FILTER (truth = predicted) AS n_correct"""
ACCURACY = "n_correct / nullif(n_total, 0) AS accuracy"


def to_utc(column: str) -> str:
    """Return SQL that converts ``column`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def _build_parse_sql(table: str) -> str:
    return f"""
    SELECT line_id, source, date_trunc('week', {to_utc("loaded_at")})::DATE AS week,
           regexp_extract(value, {LINE_PATTERN}, 1) AS doc_id,
           regexp_extract(value, {LINE_PATTERN}, 2) AS label,
           regexp_extract(value, {LINE_PATTERN}, 3) AS text
    FROM {table} WHERE regexp_matches(value, {LINE_PATTERN})"""


TRAIN_DOCS = f"train_docs AS ({_build_parse_sql('train_lines')})"
TEST_DOCS = f"test_docs AS ({_build_parse_sql('test_lines')})"
DELIVERIES = f"""deliveries AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, doc_id, NULL::VARCHAR AS label, n_copies,
           {to_utc("created_at")} AS created_at, {to_utc("received_at")} AS received_at,
           {SINGLE_LINE_TEXT} AS text
    FROM (SELECT *, count(*) AS n_copies FROM incoming_docs GROUP BY ALL))"""
LATEST_TEXTS = f"""latest_texts AS (
    SELECT doc_id AS line_id, doc_id, NULL::VARCHAR AS label,
           first({SINGLE_LINE_TEXT} ORDER BY received_at DESC, {SINGLE_LINE_TEXT}) AS text
    FROM incoming_docs GROUP BY doc_id)"""
LATEST_LABELS = """truths AS (
    SELECT doc_id, first(label ORDER BY labeled_at DESC, label) AS label
    FROM true_labels WHERE label IS NOT NULL GROUP BY doc_id)"""


def trained(
    prefix: str,
    docs: str = "train_docs",
    model: str = "0",
    features: str = f"list_distinct({WORDS})",
    weight: str = "1",
) -> str:
    """Build the ``<prefix>_classes`` and ``<prefix>_pairs`` CTEs, one model per ``model`` value."""
    return f"""
    {prefix}_classes AS (
        SELECT {model} AS model, label, sum({weight})::DOUBLE AS n_docs,
               sum(n_docs) OVER (PARTITION BY model) AS total_docs, n_docs / total_docs AS prior
        FROM {docs} GROUP BY 1, 2),
    {prefix}_pairs AS (
        SELECT model, label, word, sum(weight)::DOUBLE AS freq
        FROM (SELECT {model} AS model, label, {weight} AS weight, unnest({features}) AS word
              FROM {docs})
        GROUP BY ALL)"""


def build_scoring_sql(
    prefix: str,
    model_prefix: str,
    docs: str = "test_docs",
    model: str = "0",
    tokens: str = TOKENS,
    per_token: str = "ln((df + 1) / (n_docs + 2))",
    start: str = "ln(prior)",
) -> str:
    """Build CTEs of class scores per line (``<prefix>_scores``) and per id (``<prefix>_ranks``).

    The corresponding top predictions are in ``<prefix>_lines`` and ``<prefix>_ids``.
    """
    return f"""
    {prefix}_docs AS (
        SELECT {model} AS model, line_id, doc_id, label AS truth, {tokens} AS tokens FROM {docs}),
    {prefix}_sums AS (
        SELECT model, line_id, label, fsum({per_token}) AS total
        FROM (SELECT *, coalesce(freq, 0) AS df
              FROM (SELECT model, line_id, truth, unnest(tokens) AS word FROM {prefix}_docs)
              JOIN {model_prefix}_classes USING (model)
              LEFT JOIN {model_prefix}_pairs USING (model, label, word))
        GROUP BY ALL),
    {prefix}_scores AS MATERIALIZED (
        SELECT model, line_id, doc_id, truth, len(tokens) AS n_tokens, label, prior,
               {start} + coalesce(total, 0) AS score
        FROM {prefix}_docs JOIN {model_prefix}_classes AS c USING (model)
        LEFT JOIN {prefix}_sums USING (model, line_id, label)),
    {prefix}_lines AS (
        SELECT * RENAME (label AS predicted) FROM {prefix}_scores
        QUALIFY row_number() OVER (PARTITION BY model, line_id ORDER BY {BEST_FIRST_ORDER}) = 1),
    {prefix}_ranks AS (
        SELECT *, row_number() OVER (PARTITION BY model, doc_id ORDER BY {BEST_FIRST_ORDER}) AS place,
               exp(score - top[1]) / sum(exp(score - top[1])) OVER (PARTITION BY model, doc_id)
                   AS chance,
               round(top[1] - top[-1], 6) AS margin
        FROM (SELECT model, doc_id, label, prior, min(truth) AS truth, max(score) AS score,
                     max(max(score), 2) OVER (PARTITION BY model, doc_id) AS top
              FROM {prefix}_scores GROUP BY model, doc_id, label, prior)),
    {prefix}_ids AS (SELECT * RENAME (label AS predicted) FROM {prefix}_ranks WHERE place = 1)"""


def model_table(docs: str = "train_docs") -> str:
    """Build the ``model_table`` CTE: a row per class and word, plus a null-word class fallback."""
    return f"""{trained("stored", docs)},
    model_table AS (
        SELECT label, word, n_docs::BIGINT AS n_docs, prior, freq::BIGINT AS doc_freq,
               (freq + 1) / (n_docs + 2) AS prob
        FROM (SELECT label, word, freq FROM stored_pairs
              UNION ALL SELECT label, NULL, 0 FROM stored_classes)
        JOIN stored_classes USING (label))"""


MODEL = f"{TRAIN_DOCS}, {trained('base')}"
TEST_SCORES = f"{MODEL}, {TEST_DOCS}, {build_scoring_sql('tested', 'base')}"
INCOMING_SCORES = (
    f"{MODEL}, {DELIVERIES}, {build_scoring_sql('delivered', 'base', 'deliveries')}"
)
