"""Top-N prediction, cost-sensitive prediction and confidence analysis based on class scores.

The ``scored_df`` argument is the output of :meth:`Scorer.score_documents`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    percentile_approx,
    posexplode,
    transform,
    when,
)

from wordprior.functions.arrays import array_sum
from wordprior.functions.scores import (
    best_slot,
    class_at,
    probabilities,
    round_score,
    top_class_indices,
)
from wordprior.operators.groups import top_n_per_group
from wordprior.operators.model import CountModel
from wordprior.operators.ranking import with_margin


def top_classes(
    scored_df: DataFrame, n: int = 3, temperature: float = 1.0
) -> DataFrame:
    """Return the top ``n`` classes per document, with ``place``, ``score`` and ``probability``.

    A ``temperature`` from :func:`fit_temperature` makes the probabilities less overconfident.
    """
    scores = col("scores")
    class_index = col("slot")
    return (
        scored_df.withColumn("probabilities", probabilities(scores, temperature))
        .select("*", posexplode(top_class_indices(scores, n)).alias("position", "slot"))
        .select(
            "doc_id",
            (col("position") + 1).alias("place"),
            class_at(class_index)["label"].alias("label"),
            scores[class_index].alias("score"),
            round_score(col("probabilities")[class_index]).alias("probability"),
        )
    )


def predict_min_cost_classes(
    model: CountModel, catalog: DataFrame, docs: DataFrame
) -> DataFrame:
    """Predict the class with the lowest ``expected_cost`` of misclassification.

    Costs come from ``miss_cost`` in ``catalog`` and default to 1 if missing or not positive.
    ``changed`` flags documents whose prediction differs from the most probable class.
    """
    miss_cost = col("miss_cost")
    scores = col("scores")
    class_index = col("slot")
    class_costs = model.classes.join(
        catalog.select("label", "miss_cost"), "label", "left"
    )
    class_costs = class_costs.withColumn(
        "miss_cost", when(miss_cost > 0, miss_cost).otherwise(1)
    )

    weighted_scores = transform(
        scores, lambda score, i: score + log(class_at(i)["miss_cost"])
    )
    expected_costs = transform(
        probabilities(scores),
        lambda prob, i: when(
            i != class_index, prob * class_at(i)["miss_cost"]
        ).otherwise(0.0),
    )
    return (
        model.scorer(classes=class_costs)
        .score_documents(docs)
        .withColumn("slot", best_slot(weighted_scores))
        .select(
            "doc_id",
            class_at(class_index)["label"].alias("predicted"),
            round_score(array_sum(expected_costs)).alias("expected_cost"),
            (class_index != best_slot(scores)).alias("changed"),
        )
    )


def select_least_confident(
    scored_df: DataFrame, annotations: DataFrame, n: int = 50
) -> DataFrame:
    """Return the ``n`` unlabeled documents with the smallest ``margin`` per predicted class."""
    labeled_ids = (
        annotations.filter(col("label").isNotNull()).select("doc_id").distinct()
    )
    unlabeled_df = with_margin(scored_df).join(labeled_ids, "doc_id", "left_anti")
    ranked_df = top_n_per_group(
        unlabeled_df, ["predicted"], [col("margin"), col("doc_id")], n
    )
    return ranked_df.select("predicted", "place", "doc_id", "margin")


def compute_margin_quantiles(
    scored_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    precision: int = 1000,
) -> DataFrame:
    """Estimate margin percentiles per predicted class, with relative rank error 1/``precision``."""
    quantiles = percentile_approx(
        "margin", [pct / 100 for pct in percentiles], precision
    )
    return (
        with_margin(scored_df)
        .groupBy("predicted")
        .agg(count("*").alias("n_docs"), quantiles.alias("margins"))
        .select(
            "predicted", "n_docs", posexplode("margins").alias("position", "margin")
        )
        .withColumn("pct", lit(list(percentiles))[col("position")])
        .select("predicted", "pct", "n_docs", "margin")
    )
