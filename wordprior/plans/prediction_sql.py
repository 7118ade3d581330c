"""DuckDB reference queries for :mod:`wordprior.plans.prediction`."""

from wordprior.plans.common_sql import (
    BEST_FIRST_ORDER,
    INCOMING_SCORES,
    MODEL,
    SINGLE_LINE_TEXT,
    TEST_DOCS,
    TEST_SCORES,
    TOKENS,
    TRAIN_DOCS,
    build_scoring_sql,
    trained,
)

TRAIN_AND_PREDICT = f"""
WITH {TEST_SCORES} SELECT doc_id, truth AS label, predicted, score FROM tested_ids"""

PREDICT_CLASS = f"WITH {TEST_SCORES} SELECT doc_id, predicted, score FROM tested_ids"

CLASSIFY_WITH_STORED_MODEL = f"""
WITH {INCOMING_SCORES} SELECT doc_id, predicted, score FROM delivered_ids"""

CLASSIFY_DOCUMENT_TABLE = f"""
WITH docs AS (SELECT doc_id AS line_id, doc_id, lang AS label, {SINGLE_LINE_TEXT} AS text FROM documents),
{trained("base", "(FROM docs WHERE doc_id % 5 <> 0 AND label IS NOT NULL)")},
{build_scoring_sql("held_out", "base", "(FROM docs WHERE doc_id % 5 = 0)")}
SELECT doc_id, truth AS label, predicted, score FROM held_out_ids"""

DOC_CLASS_CANDIDATES = f"""
WITH {MODEL}, {TEST_DOCS}
SELECT line_id, doc_id, c.label, ln(prior) AS log_prior FROM test_docs, base_classes AS c"""

TOKEN_LIKELIHOODS = f"""
WITH {MODEL}, {TEST_DOCS},
occurrences AS (
    SELECT word, 0 AS model, count(*) AS n_occurrences
    FROM (SELECT unnest({TOKENS}) AS word FROM test_docs) GROUP BY word)
SELECT word AS token, label, n_occurrences, freq IS NOT NULL AS seen,
       (coalesce(freq, 0) + 1) / (n_docs + 2) AS prob
FROM occurrences JOIN base_classes USING (model) LEFT JOIN base_pairs USING (label, word)"""

DOC_CLASS_SCORES = f"""
WITH {TEST_SCORES}
SELECT line_id, doc_id, label, n_tokens, ln(prior) AS log_prior, score FROM tested_scores"""

EXPLAIN_PREDICTIONS = f"""
WITH {TEST_SCORES},
rivals AS (
    SELECT line_id, list(label ORDER BY {BEST_FIRST_ORDER}) AS ranking, ranking[1] AS predicted,
           ranking[2] AS runner_up
    FROM tested_scores GROUP BY line_id),
occurrences AS (
    SELECT line_id, token, count(*) AS n
    FROM (SELECT line_id, unnest(tokens) AS token FROM tested_docs) GROUP BY ALL),
weighed AS (
    SELECT line_id, predicted, runner_up, token,
           round(n * ln(((coalesce(wp.freq, 0) + 1) / (p.n_docs + 2))
                        / ((coalesce(wr.freq, 0) + 1) / (r.n_docs + 2))), 6) AS weight
    FROM occurrences JOIN rivals USING (line_id)
    JOIN base_classes AS p ON p.label = predicted
    JOIN base_classes AS r ON r.label = runner_up
    LEFT JOIN base_pairs AS wp ON wp.label = predicted AND wp.word = token
    LEFT JOIN base_pairs AS wr ON wr.label = runner_up AND wr.word = token)
SELECT line_id,
       (row_number() OVER (PARTITION BY line_id ORDER BY weight DESC, token))::INT AS place,
       predicted, runner_up, token, weight
FROM weighed WHERE weight > 0 QUALIFY place <= 3"""

TOP_CLASSES = f"""
WITH {INCOMING_SCORES}
SELECT doc_id, place::INT AS place, label, score, round(chance, 6) AS probability
FROM delivered_ranks WHERE place <= 3"""

COST_SENSITIVE_PREDICTIONS = f"""
WITH {INCOMING_SCORES},
priced AS (
    SELECT *, CASE WHEN miss_cost > 0 THEN miss_cost ELSE 1 END AS price,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(score + ln(price), 6) DESC, label)
               = 1 AS chosen
    FROM delivered_ranks LEFT JOIN class_catalog USING (label))
SELECT doc_id, max(label) FILTER (chosen) AS predicted,
       round(sum(if(chosen, 0, price * chance)), 6) AS expected_cost,
       bool_or(chosen AND place > 1) AS changed
FROM priced GROUP BY doc_id"""

LEAST_CONFIDENT_PREDICTIONS = f"""
WITH {INCOMING_SCORES},
unlabelled AS (
    SELECT predicted, doc_id, margin FROM delivered_ids
    WHERE doc_id NOT IN (SELECT doc_id FROM true_labels WHERE label IS NOT NULL))
SELECT predicted,
       (row_number() OVER (PARTITION BY predicted ORDER BY margin, doc_id))::INT AS place,
       doc_id, margin
FROM unlabelled QUALIFY place <= 50"""

PER_SOURCE_PREDICTIONS = f"""
WITH {TEST_SCORES}, {trained("feed", model="source")}, {build_scoring_sql("own", "feed", model="source")}
SELECT line_id, source, own.predicted IS NOT NULL AS own_model,
       coalesce(own.predicted, pooled.predicted) AS predicted,
       coalesce(own.score, pooled.score) AS score
FROM test_docs JOIN tested_lines AS pooled USING (line_id)
LEFT JOIN own_lines AS own USING (line_id)"""

TWO_LEVEL_PREDICTIONS = f"""
WITH {TRAIN_DOCS}, {TEST_DOCS},
grouped AS (
    SELECT label, text, coalesce(topic_group, 'other') AS parent
    FROM train_docs LEFT JOIN class_catalog USING (label)),
{trained("upper", "(SELECT parent AS label, text FROM grouped)")}, {build_scoring_sql("coarse", "upper")},
routed AS (SELECT t.*, predicted AS parent FROM test_docs AS t JOIN coarse_lines USING (line_id)),
{trained("lower", "grouped", model="parent")}, {build_scoring_sql("fine", "lower", "routed", model="parent")}
SELECT line_id, model AS predicted_group, predicted, score FROM fine_lines"""
