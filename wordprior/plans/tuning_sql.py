"""DuckDB reference queries for :mod:`wordprior.plans.tuning`."""

import string

from wordprior.plans.common_sql import (
    ACCURACY,
    MODEL,
    N_TOTAL_AND_CORRECT,
    TEST_DOCS,
    TEST_SCORES,
    TRAIN_DOCS,
    WORDS,
    build_scoring_sql,
    trained,
)


def _build_sweep_sql(
    values: str, train_source: str = "train_docs, settings", **scoring_kwargs: str
) -> str:
    """Build the CTEs for a parameter sweep; ``results`` has one row per ``setting`` in ``values``."""
    return f"""
    {TEST_DOCS}, settings AS (SELECT unnest({values}) AS setting),
    {trained("family", train_source, model="setting")},
    {build_scoring_sql("swept", "family", "test_docs, settings", model="setting", **scoring_kwargs)},
    results AS (
        SELECT setting, {N_TOTAL_AND_CORRECT}, {ACCURACY}
        FROM settings LEFT JOIN swept_ids ON model = setting GROUP BY setting)"""


CROSS_VALIDATION = f"""
WITH {TRAIN_DOCS}, folded AS (SELECT *, (line_id % 5 + 5) % 5 AS fold FROM train_docs),
{trained("rest", "folded JOIN range(5) AS folds(held) ON fold <> held", model="held")},
{build_scoring_sql("held", "rest", "folded", model="fold")}
SELECT fold::INT AS fold, (SELECT count(*) FROM folded) - count(*) AS n_train, count(*) AS n_total,
       count(*) FILTER (truth = predicted) AS n_correct, {ACCURACY}
FROM folded LEFT JOIN held_lines USING (line_id) GROUP BY fold"""

_IS_TRUE_CLASS = "(label = truth)::INT"
_LEAVE_ONE_OUT_SCORES = build_scoring_sql(
    "alone",
    "base",
    "train_docs",
    per_token=f"ln((greatest(df - {_IS_TRUE_CLASS}, 0) + 1) / (n_docs - {_IS_TRUE_CLASS} + 2))",
    start=f"ln(nullif(n_docs - {_IS_TRUE_CLASS}, 0) / (total_docs - 1))",
)

LEAVE_ONE_OUT_PREDICTIONS = f"""
WITH {MODEL}, {_LEAVE_ONE_OUT_SCORES}
SELECT line_id, truth AS label, if(score IS NULL, NULL, predicted) AS predicted, score
FROM alone_lines"""

SUSPECTED_MISLABELS = f"""
WITH {MODEL}, {_LEAVE_ONE_OUT_SCORES},
stated AS (SELECT line_id, score AS own FROM alone_scores WHERE label = truth)
SELECT line_id, doc_id, truth AS label, predicted, round(score - own, 6) AS margin
FROM alone_lines JOIN stated USING (line_id)
WHERE score IS NOT NULL AND (margin IS NULL OR margin >= 10)"""

WEEKLY_BACKTEST = f"""
WITH {TRAIN_DOCS},
windows AS (
    SELECT label, text, monday FROM train_docs
    JOIN (SELECT DISTINCT week AS monday FROM train_docs) ON monday - week BETWEEN 7 AND 28),
{trained("recent", "windows", model="monday")}, {build_scoring_sql("next", "recent", "train_docs", "week")}
SELECT model AS week_start, (SELECT count(*) FROM windows WHERE monday = model) AS n_train,
       {N_TOTAL_AND_CORRECT}, {ACCURACY}
FROM next_lines GROUP BY model"""

_ALPHAS = "[0.01, 0.1, 0.5, 1, 2, 10]::DOUBLE[]"

SMOOTHING_SEARCH = f"""
WITH {TRAIN_DOCS}, {_build_sweep_sql(_ALPHAS, per_token="ln((df + model) / (n_docs + 2 * model))")}
SELECT setting AS alpha, n_total, n_correct, accuracy,
       row_number() OVER (ORDER BY n_correct DESC, setting) = 1 AS best
FROM results"""

MODEL_PRUNING_SWEEP = f"""
WITH {MODEL},
{_build_sweep_sql("[1, 2, 5, 10, 50]", per_token="ln((if(df >= model, df, 0) + 1) / (n_docs + 2))")}
SELECT setting AS min_doc_freq, (SELECT count(*) FROM base_pairs WHERE freq >= setting) AS n_pairs,
       n_total, n_correct, accuracy
FROM results"""

_SELECTED_WORD_LOG_PROB = """
if((SELECT place FROM gains WHERE gains.chosen = word) <= model, ln((df + 1) / (n_docs + 2)), 0)"""

WORD_SELECTION_SWEEP = f"""
WITH {MODEL},
cells AS (
    SELECT word, n_docs, total_docs,
           unnest([coalesce(freq, 0), n_docs - coalesce(freq, 0)]) AS joint,
           unnest([word_docs, total_docs - word_docs]) AS side
    FROM (SELECT model, word, sum(freq) AS word_docs FROM base_pairs GROUP BY ALL)
    JOIN base_classes USING (model) LEFT JOIN base_pairs USING (label, word)),
gains AS MATERIALIZED (
    SELECT word AS chosen,
           sum(joint / total_docs * ln(joint * total_docs / (n_docs * side))) AS gain,
           row_number() OVER (ORDER BY round(gain, 9) DESC, word) AS place
    FROM cells WHERE joint > 0 GROUP BY word),
{_build_sweep_sql("[100, 1000, 10000]", per_token=_SELECTED_WORD_LOG_PROB)}
SELECT setting AS k, (SELECT count(*) FROM gains WHERE place <= setting) AS n_words,
       n_total, n_correct, accuracy
FROM results"""

_TRAIN_SAMPLES = "train_docs JOIN settings ON (line_id % 100 + 100) % 100 < setting"

LEARNING_CURVE = f"""
WITH {TRAIN_DOCS}, {_build_sweep_sql("[5, 10, 25, 50, 100]", _TRAIN_SAMPLES)}
SELECT setting AS pct, coalesce(total_docs, 0)::BIGINT AS n_train, n_total, n_correct, accuracy
FROM results LEFT JOIN (SELECT DISTINCT model, total_docs FROM family_classes) ON model = setting"""

_LOWERCASE_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text"
)

TOKENIZER_COMPARISON = f"""
WITH {TEST_SCORES}, {build_scoring_sql("alike", "base", tokens=WORDS)},
{build_scoring_sql("once", "base", tokens=f"list_distinct({WORDS})")},
{trained("lower", f"(SELECT * REPLACE ({_LOWERCASE_TEXT}) FROM train_docs)")},
{build_scoring_sql("lowered", "lower", f"(SELECT * REPLACE ({_LOWERCASE_TEXT}) FROM test_docs)", tokens=WORDS)},
outcomes AS (
    SELECT v.*, v.truth = v.predicted AS is_right, o.truth = o.predicted AS was_right
    FROM (SELECT 'original' AS variant, * FROM tested_ids
          UNION ALL SELECT 'same_split', * FROM alike_ids
          UNION ALL SELECT 'word_set', * FROM once_ids
          UNION ALL SELECT 'lower_case', * FROM lowered_ids) AS v
    JOIN tested_ids AS o USING (doc_id))
SELECT variant, {N_TOTAL_AND_CORRECT}, count(*) FILTER (is_right AND NOT was_right) AS n_gained,
       count(*) FILTER (was_right AND NOT is_right) AS n_lost,
       pow(n_gained - n_lost, 2) / nullif(n_gained + n_lost, 0) AS mcnemar
FROM (VALUES ('original'), ('same_split'), ('word_set'), ('lower_case')) AS variants(variant)
LEFT JOIN outcomes USING (variant) GROUP BY variant"""
