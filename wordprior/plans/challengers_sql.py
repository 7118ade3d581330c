"""DuckDB reference queries for the exact results of :mod:`wordprior.plans.challengers`."""

from wordprior.plans.common_sql import (
    LATEST_TEXTS,
    MODEL,
    N_TOTAL_AND_CORRECT,
    TEST_DOCS,
    TRAIN_DOCS,
    WORDS,
    build_scoring_sql,
    trained,
)


def _build_predictions_sql(
    model_ctes: str, model_prefix: str = "base", **scoring_kwargs: str
) -> str:
    return f"""
    WITH {model_ctes}, {TEST_DOCS}, {build_scoring_sql("tested", model_prefix, **scoring_kwargs)}
    SELECT doc_id, predicted, score FROM tested_ids"""


def _build_dense_model_sql(freq_expr: str) -> str:
    """Build CTEs for a ``dense`` model with ``freq_expr`` for every class and vocabulary word."""
    return f"""
    dense_classes AS (FROM base_classes),
    dense_pairs AS (
        SELECT model, label, word, {freq_expr} AS freq
        FROM (SELECT model, label, word, n_docs, coalesce(freq, 0) AS n
              FROM (SELECT DISTINCT model, word FROM base_pairs) JOIN base_classes USING (model)
              LEFT JOIN base_pairs USING (model, label, word))
        WINDOW of_class AS (PARTITION BY label), of_word AS (PARTITION BY word))"""


_TERM_FREQUENCY_MODEL = f"{TRAIN_DOCS}, {trained('base', features=WORDS)}"
_MULTINOMIAL_PROB = "(n + 1) / sum(n + 1) OVER of_class"
_INVERSE_COMPLEMENT_PROB = """
(sum(n) OVER () - sum(n) OVER of_class + count(*) OVER of_class) / (sum(n) OVER of_word - n + 1)"""

MULTINOMIAL_PREDICTIONS = _build_predictions_sql(
    f"{_TERM_FREQUENCY_MODEL}, {_build_dense_model_sql(_MULTINOMIAL_PROB)}",
    "dense",
    tokens=WORDS,
    per_token="ln(freq)",
)

COMPLEMENT_PREDICTIONS = _build_predictions_sql(
    f"{_TERM_FREQUENCY_MODEL}, {_build_dense_model_sql(_INVERSE_COMPLEMENT_PROB)}",
    "dense",
    tokens=WORDS,
    per_token="ln(freq)",
    start="0",
)

BERNOULLI_PREDICTIONS = _build_predictions_sql(
    f"{MODEL}, {_build_dense_model_sql('(n + 1) / (n_docs + 2)')}",
    "dense",
    tokens=f"list_distinct({WORDS})",
    per_token="ln(freq) - ln(1 - freq)",
    start="""ln(prior) + (SELECT coalesce(fsum(ln(1 - freq)), 0)
                          FROM dense_pairs WHERE label = c.label)""",
)

_MEAN_CLASS_SIZE = "(SELECT avg(n_docs) FROM base_classes)"

SIZE_BALANCED_PREDICTIONS = _build_predictions_sql(
    MODEL,
    per_token=f"ln((df * {_MEAN_CLASS_SIZE} / n_docs + 1) / ({_MEAN_CLASS_SIZE} + 2))",
)

_WORDS_AND_BIGRAMS = f"""
{WORDS} || [pair[1] || ' ' || pair[2] FOR pair IN list_zip({WORDS}, ({WORDS})[2:], true)]"""

WORD_PAIR_PREDICTIONS = _build_predictions_sql(
    f"{TRAIN_DOCS}, {trained('base', features=f'list_distinct({_WORDS_AND_BIGRAMS})')}",
    tokens=_WORDS_AND_BIGRAMS,
)


def _build_retraining_sql(n_iterations: int, weight: str, condition: str) -> str:
    """Build CTEs for models ``step0`` through ``step<n_iterations>``.

    Each iteration trains on the training set plus the latest texts, pseudo-labeled by the previous
    model.
    """
    ctes = [f"{TRAIN_DOCS}, {LATEST_TEXTS}, {trained('step0')}"]
    for step in range(n_iterations):
        ctes.append(f"""
        {build_scoring_sql(f"rated{step}", f"step{step}", "latest_texts")},
        enlarged{step} AS (
            SELECT label, text, 1::DOUBLE AS amount FROM train_docs
            UNION ALL SELECT rated.label, text, {weight}
            FROM rated{step}_ranks AS rated JOIN latest_texts USING (doc_id) WHERE {condition}),
        {trained(f"step{step + 1}", f"enlarged{step}", weight="amount")}""")
    return ",".join(ctes)


_RESULTS_BY_STEP = " UNION ALL ".join(f"""
    (WITH {build_scoring_sql("tested", f"step{step}")}
     SELECT {step} AS round_no,
            (SELECT coalesce(sum(n_docs), 0)::BIGINT FROM step{step}_classes)
            - (SELECT count(*) FROM train_docs) AS n_added, {N_TOTAL_AND_CORRECT}
     FROM tested_ids)""" for step in range(4))

SELF_TRAINING = f"""
WITH {_build_retraining_sql(3, "1", "place = 1 AND margin >= 5")}, {TEST_DOCS} {_RESULTS_BY_STEP}"""

SOFT_LABEL_TRAINING = _build_predictions_sql(
    _build_retraining_sql(5, "chance", "true"), "step5"
)
