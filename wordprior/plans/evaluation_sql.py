"""DuckDB reference queries for :mod:`wordprior.plans.evaluation`."""

from wordprior.plans import common_sql
from wordprior.plans.common_sql import (
    INCOMING_SCORES,
    N_TOTAL_AND_CORRECT,
    SINGLE_LINE_TEXT,
    TEST_SCORES,
    LATEST_LABELS,
    build_scoring_sql,
    trained,
)

ACCURACY = f"""
WITH {TEST_SCORES}
SELECT n_correct, n_total, {common_sql.ACCURACY}
FROM (SELECT {N_TOTAL_AND_CORRECT} FROM tested_ids)"""

TRAIN_AND_EVALUATE = ACCURACY

CORRECT_DOC_IDS = (
    f"WITH {TEST_SCORES} SELECT doc_id FROM tested_ids WHERE truth = predicted"
)

PREDICTION_OUTCOMES = f"""
WITH {INCOMING_SCORES}, {LATEST_LABELS}
SELECT doc_id, label, predicted, label = predicted AS correct
FROM delivered_ids LEFT JOIN truths USING (doc_id)"""

EVALUATE_STORED_PREDICTIONS = f"""
SELECT count(*) FILTER (correct) AS n_correct, count(label) AS n_total, {common_sql.ACCURACY},
       count(*) - n_total AS n_unlabeled
FROM ({PREDICTION_OUTCOMES})"""

EVALUATE_LABEL_COLUMNS = f"""
WITH docs AS (
    SELECT doc_id AS line_id, doc_id, target, label::VARCHAR AS label, {SINGLE_LINE_TEXT} AS text
    FROM documents
    JOIN (SELECT doc_id, 'quality' AS target, quality AS label FROM labels
          UNION ALL SELECT doc_id, 'toxic', toxic FROM labels) USING (doc_id)
    WHERE label IS NOT NULL),
training AS (FROM docs WHERE doc_id % 5 <> 0),
{trained("base", "training", model="target")},
{build_scoring_sql("held_out", "base", "(FROM docs WHERE doc_id % 5 = 0)", model="target")}
SELECT model AS target, (SELECT count(*) FROM training WHERE target = targets.model) AS n_train,
       {N_TOTAL_AND_CORRECT}, {common_sql.ACCURACY}
FROM (VALUES ('quality'), ('toxic')) AS targets(model) LEFT JOIN held_out_ids USING (model)
GROUP BY model"""

CONFUSION_MATRIX = f"""
WITH {TEST_SCORES}
SELECT truth AS label, predicted, count(*) AS n_docs,
       n_docs / sum(n_docs) OVER (PARTITION BY truth) AS share
FROM tested_ids GROUP BY truth, predicted"""

_PER_CLASS_CTES = f"""{TEST_SCORES},
tallies AS (
    SELECT label,
           (SELECT count(*) FROM tested_ids WHERE truth = label) AS n_true,
           (SELECT count(*) FROM tested_ids WHERE predicted = label) AS n_predicted,
           (SELECT count(*) FROM tested_ids WHERE truth = label AND predicted = label) AS n_correct,
    FROM (SELECT label FROM base_classes UNION SELECT truth FROM tested_ids)),
per_class AS (
    SELECT *, n_correct / nullif(n_predicted, 0) AS "precision",
           n_correct / nullif(n_true, 0) AS recall,
           2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
    FROM tallies)"""

PER_CLASS_METRICS = f"WITH {_PER_CLASS_CTES} SELECT * FROM per_class"

SUMMARY_METRICS = f"""
WITH {_PER_CLASS_CTES},
sums AS (
    SELECT nullif(sum(n_true), 0)::DOUBLE AS n, avg(f1) FILTER (n_docs IS NOT NULL) AS macro_f1,
           sum(n_true * f1) / n AS weighted_f1, sum(n_correct) / n AS observed,
           sum(n_true * n_predicted) / (n * n) AS chance,
           first(n_true ORDER BY n_docs DESC NULLS LAST, label) / n AS baseline_accuracy
    FROM per_class LEFT JOIN base_classes USING (label))
SELECT coalesce(n, 0)::BIGINT AS n_total, macro_f1, weighted_f1,
       (observed - chance) / nullif(1 - chance, 0) AS kappa, baseline_accuracy
FROM sums"""

ACCURACY_BY_SOURCE_AND_LENGTH = f"""
WITH {TEST_SCORES},
banded AS (
    SELECT source, truth = predicted AS correct,
           CASE WHEN n_tokens < 10 THEN 'short' WHEN n_tokens < 50 THEN 'medium'
                WHEN n_tokens < 500 THEN 'long' ELSE 'huge' END AS length_band
    FROM tested_lines JOIN test_docs USING (line_id))
SELECT level, source, length_band, count(*) AS n_lines, count(*) FILTER (correct) AS n_correct,
       n_correct / n_lines AS accuracy
FROM (SELECT 'both' AS level, source, length_band, correct FROM banded
      UNION ALL SELECT 'source', source, NULL, correct FROM banded
      UNION ALL SELECT 'length', NULL, length_band, correct FROM banded
      UNION ALL SELECT 'all', NULL, NULL, correct FROM banded)
GROUP BY level, source, length_band"""

TOP_K_ACCURACY = f"""
WITH {TEST_SCORES},
hits AS (
    SELECT k::INT AS k, (SELECT count(*) FROM tested_ids) AS n_total,
           (SELECT count(*) FROM tested_ranks WHERE truth = label AND place <= k) AS n_hits
    FROM (SELECT row_number() OVER () AS k FROM base_classes))
SELECT *, n_hits / nullif(n_total, 0) AS accuracy FROM hits"""

ONE_VS_REST_AUC = f"""
WITH {TEST_SCORES},
leads AS (
    SELECT label, truth = label AS positive,
           round(score - if(score = top[1], top[-1], top[1]), 6) AS ahead
    FROM tested_ranks),
placed AS (
    SELECT *, avg(positive::INT) OVER (PARTITION BY label ORDER BY ahead DESC) AS precision_here,
           count(*) FILTER (NOT positive) OVER (PARTITION BY label ORDER BY ahead)
           - count(*) FILTER (NOT positive) OVER (PARTITION BY label, ahead) / 2 AS pairs_won
    FROM leads)
SELECT label, count(*) FILTER (positive) AS n_pos, count(*) FILTER (NOT positive) AS n_neg,
       sum(pairs_won) FILTER (positive) / nullif(n_pos * n_neg, 0) AS auc,
       avg(precision_here) FILTER (positive) AS average_precision
FROM base_classes LEFT JOIN placed USING (label) GROUP BY label"""

PRECISION_THRESHOLDS = f"""
WITH {TEST_SCORES},
cuts AS (
    SELECT predicted, margin, count(*) OVER surer AS accepted,
           count(*) FILTER (truth = predicted) OVER surer AS correct,
           10 * correct >= 9 * accepted AS precise
    FROM tested_ids WINDOW surer AS (PARTITION BY predicted ORDER BY margin DESC))
SELECT predicted, count(*) AS n_predicted, min(margin) FILTER (precise) AS threshold,
       coalesce(arg_min(accepted, margin) FILTER (precise), 0) AS n_accepted,
       coalesce(arg_min(correct, margin) FILTER (precise), 0) AS n_correct
FROM cuts GROUP BY predicted"""

CALIBRATION_BINS = f"""
WITH {TEST_SCORES}
SELECT least(round(chance * 1e6)::BIGINT // 100000, 9)::INT AS bin, count(*) AS n_docs,
       count(*) FILTER (truth = predicted) AS n_correct, avg(round(chance, 6)) AS mean_confidence,
       n_correct / n_docs AS accuracy
FROM tested_ids GROUP BY bin"""
