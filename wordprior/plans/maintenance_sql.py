"""DuckDB reference queries for :mod:`wordprior.plans.maintenance`."""

from wordprior.plans.common_sql import (
    INCOMING_SCORES,
    LATEST_TEXTS,
    N_TOTAL_AND_CORRECT,
    TEST_SCORES,
    TRAIN_DOCS,
    LATEST_LABELS,
    WORDS,
    model_table,
    build_scoring_sql,
    trained,
    to_utc,
)

INCREMENTAL_MODEL_UPDATE = f"""
WITH {TRAIN_DOCS}, {model_table()},
latest AS (
    SELECT label, word, max(week) AS last_week
    FROM (SELECT label, week, unnest(list_append({WORDS}, NULL)) AS word FROM train_docs)
    GROUP BY ALL)
SELECT m.label, m.word, n_docs, doc_freq, prob, last_week
FROM model_table AS m
JOIN latest ON m.label = latest.label AND m.word IS NOT DISTINCT FROM latest.word"""

_CORRECTED_DOCS_CTES = """
decisive AS (
    FROM line_corrections WHERE kind = 'withdraw' OR kind = 'relabel' AND new_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1),
corrected AS (
    SELECT coalesce(new_label, label) AS label, text
    FROM train_docs LEFT JOIN decisive USING (line_id) WHERE kind IS DISTINCT FROM 'withdraw')"""

APPLY_LINE_CORRECTIONS = f"""
WITH {TRAIN_DOCS}, {_CORRECTED_DOCS_CTES}, {model_table("corrected")}
SELECT * EXCLUDE (prior) FROM model_table"""

RETRAIN_WITH_FEEDBACK = f"""
WITH {TEST_SCORES}, {LATEST_TEXTS}, {LATEST_LABELS},
names AS (SELECT unnest(['current', 'candidate']) AS name),
training AS (
    SELECT name, label, text FROM train_docs, names
    UNION ALL SELECT 'candidate', truths.label, text FROM latest_texts JOIN truths USING (doc_id)
    WHERE truths.label IN (SELECT label FROM train_docs)),
{trained("rival", "training", model="name")},
{build_scoring_sql("tried", "rival", "test_docs, names", model="name")},
results AS (
    SELECT name AS model, (SELECT count(*) FROM training WHERE name = names.name) AS n_train,
           {N_TOTAL_AND_CORRECT}, count(*) FILTER (predicted <> earlier) AS n_changed
    FROM names LEFT JOIN tried_ids ON tried_ids.model = name
    LEFT JOIN (SELECT doc_id, predicted AS earlier FROM tested_ids) USING (doc_id)
    GROUP BY name)
SELECT *, row_number() OVER (ORDER BY n_correct DESC, model = 'candidate') = 1 AS active
FROM results"""

UPSERT_LATEST_PREDICTIONS = f"""
WITH {INCOMING_SCORES}
SELECT d.doc_id, predicted, score, (min(received_at) OVER of_doc)::DATE AS first_day,
       received_at::DATE AS last_day
FROM delivered_lines JOIN deliveries AS d USING (line_id)
WINDOW of_doc AS (PARTITION BY d.doc_id)
QUALIFY row_number() OVER (of_doc ORDER BY received_at DESC, round(score, 6) DESC, predicted) = 1"""

COMPARE_MODEL_VERSIONS = f"""
WITH {TEST_SCORES}, {_CORRECTED_DOCS_CTES}, {trained("later", "corrected")}, {build_scoring_sql("again", "later")},
sizes AS (
    SELECT label, o.n_docs AS old_n, o.total_docs AS old_total,
           n.n_docs AS new_n, n.total_docs AS new_total
    FROM base_classes AS o FULL JOIN later_classes AS n USING (label)),
fractions(kind, label, word, a, b, c, d) AS (
    SELECT 'prior', label, NULL::VARCHAR, old_n, old_total, new_n, new_total FROM sizes
    UNION ALL SELECT 'word', label, NULL, 1, old_n + 2, 1, new_n + 2 FROM sizes
    UNION ALL SELECT 'word', label, word, coalesce(o.freq, 0) + 1, old_n + 2,
                     coalesce(n.freq, 0) + 1, new_n + 2
    FROM base_pairs AS o FULL JOIN later_pairs AS n USING (label, word) JOIN sizes USING (label))
SELECT kind, label, word, NULL::VARCHAR AS doc_id, NULL::VARCHAR AS old_class,
       NULL::VARCHAR AS new_class, a / b AS old_value, c / d AS new_value
FROM fractions WHERE (a * d = c * b) IS NOT TRUE
UNION ALL
SELECT 'prediction', NULL, NULL, doc_id, o.predicted, n.predicted, o.score, n.score
FROM tested_ids AS o FULL JOIN again_ids AS n USING (doc_id)
WHERE o.predicted IS DISTINCT FROM n.predicted"""

MAINTAIN_MODEL_HISTORY = f"""
WITH {TRAIN_DOCS},
loads AS (SELECT line_id, {to_utc("loaded_at")}::DATE AS since FROM train_lines),
changes AS (
    SELECT *, {to_utc("changed_at")}::DATE AS since FROM line_corrections
    WHERE kind = 'withdraw' OR kind = 'relabel' AND new_label IS NOT NULL),
days(day) AS (SELECT since FROM loads UNION SELECT since FROM changes),
daily_lines AS (
    SELECT day, if(kind = 'withdraw', NULL, coalesce(new_label, label)) AS label, text
    FROM train_docs JOIN loads USING (line_id) JOIN days ON loads.since <= day
    LEFT JOIN changes ON changes.line_id = loads.line_id AND changes.since <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, loads.line_id ORDER BY changed_at DESC, change_id DESC) = 1),
counts AS MATERIALIZED (
    SELECT day, label, word, count(*) AS n
    FROM (SELECT day, label, unnest(list_append(list_distinct({WORDS}), '')) AS word
          FROM daily_lines WHERE label IS NOT NULL)
    GROUP BY ALL),
starts AS (
    SELECT label, word, day, coalesce(n, 0) AS n_lines
    FROM (SELECT DISTINCT label, word FROM counts) CROSS JOIN days
    LEFT JOIN counts USING (label, word, day)
    QUALIFY n_lines IS DISTINCT FROM lag(n_lines) OVER (PARTITION BY label, word ORDER BY day))
SELECT label, nullif(word, '') AS word, day AS valid_from,
       lead(day) OVER (PARTITION BY label, word ORDER BY day) AS valid_to, n_lines
FROM starts QUALIFY n_lines > 0"""
