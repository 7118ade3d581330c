"""Ranking metrics for class scores.

All functions take the output of :meth:`Scorer.score_documents` for labelled documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from wordprior.functions.scores import (
    class_margins,
    margin,
    class_rank,
    round_score,
    class_index,
)
from wordprior.operators.evaluation import count_correct, with_accuracy
from wordprior.operators.groups import with_cumulative_sums, sum_columns
from wordprior.operators.scorer import Scorer, with_prediction

# Scores are rounded to six decimals, so a one-nat bucket holds at most a million distinct values.
_NATS_PER_BUCKET = 1.0


def top_k_accuracy(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute top-k accuracy for each ``k`` from 1 to the number of classes."""
    true_slot = col("truth")
    rank_counts = (
        scored.withColumn("truth", class_index(col("label")))
        .select(
            when(true_slot.isNotNull(), class_rank(col("scores"), true_slot)).alias(
                "rank"
            )
        )
        .groupBy("rank")
        .count()
    )
    histogram = rank_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("n_total"),
        collect_list(struct("rank", "count")).alias("ranks"),
    )
    k_values = explode(sequence(lit(0), lit(n_classes)))
    n_hits = expr(
        "aggregate(ranks, 0L, (hits, r) -> hits + if(r.rank <= k, r.count, 0L))"
    )
    per_k = histogram.withColumn("k", k_values).filter(col("k") > 0)
    return with_accuracy(
        per_k.select("k", "n_total", n_hits.alias("n_hits")), right="n_hits"
    )


def compute_one_vs_rest_auc(scored: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each class.

    Documents are ranked by the class's margin over the best other class, which unlike the raw score
    does not decrease with document length. Cumulative sums count the positive-negative pairs
    without materializing them.
    """
    is_positive = col("slot").eqNullSafe(col("truth"))
    margin_counts = (
        scored.withColumn("truth", class_index(col("label")))
        .select("truth", posexplode(class_margins(col("scores"))).alias("slot", "lead"))
        .groupBy("slot", round_score(col("lead")).alias("lead"))
        .agg(
            count_if(is_positive).alias("n_pos"), count_if(~is_positive).alias("n_neg")
        )
    )
    cumulative_counts = with_cumulative_sums(
        margin_counts, ["slot"], -col("lead"), _NATS_PER_BUCKET, ["n_pos", "n_neg"]
    )

    n_pos = col("n_pos")
    n_neg = col("n_neg")
    cum_pos = col("n_pos_so_far")
    per_class = cumulative_counts.groupBy("slot").agg(
        *sum_columns("n_pos", "n_neg"),
        F.sum(n_neg * (cum_pos - n_pos / 2)).alias("pairs_won"),
        F.sum(n_pos * (cum_pos / (cum_pos + col("n_neg_so_far")))).alias("precisions"),
    )
    labels = scorer.rosters.rows.select(
        posexplode("classes.label").alias("slot", "label")
    )
    all_classes = labels.join(per_class, "slot", "left").fillna(0, ["n_pos", "n_neg"])
    return all_classes.select(
        "label",
        "n_pos",
        "n_neg",
        try_divide("pairs_won", n_pos.cast("double") * n_neg).alias("auc"),
        try_divide("precisions", "n_pos").alias("average_precision"),
    )


def with_margin(scored: DataFrame) -> DataFrame:
    """Replace the score arrays with ``predicted``, its ``score`` and its ``margin``."""
    predictions = with_prediction(scored).withColumn("margin", margin(col("scores")))
    return predictions.drop("classes", "scores")


def compute_precision_thresholds(scored: DataFrame, percent: int = 90) -> DataFrame:
    """Find the lowest margin threshold that reaches ``percent`` precision for each predicted class.

    ``n_accepted`` and ``n_correct`` count the predictions at or above that ``threshold``.
    """
    margin_counts = count_correct(with_margin(scored), ["predicted", "margin"])
    cumulative_counts = with_cumulative_sums(
        margin_counts,
        ["predicted"],
        -col("margin"),
        _NATS_PER_BUCKET,
        ["n_total", "n_correct"],
    )
    n_accepted = col("n_total_so_far")
    n_correct = col("n_correct_so_far")
    meets_precision = 100 * n_correct >= percent * n_accepted
    return cumulative_counts.groupBy("predicted").agg(
        F.sum("n_total").alias("n_predicted"),
        F.min(when(meets_precision, col("margin"))).alias("threshold"),
        F.max(when(meets_precision, n_accepted).otherwise(0)).alias("n_accepted"),
        F.max(when(meets_precision, n_correct).otherwise(0)).alias("n_correct"),
    )
