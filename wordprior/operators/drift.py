"""Detect drift between incoming documents and the training corpus without using labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    try_divide,
    zip_with,
)

from wordprior.functions.scores import (
    best_slot,
    class_at,
    normalize_weights,
    probabilities,
    round_score,
)
from wordprior.functions.text import one_line
from wordprior.functions.times import utc_day
from wordprior.operators.corpus import fingerprint
from wordprior.operators.groups import (
    aggregate_arrays_elementwise,
    sum_columns,
    with_totals,
)
from wordprior.operators.model import CountModel
from wordprior.workspace import materialize


def compute_daily_drift(model: CountModel, deliveries: DataFrame) -> DataFrame:
    """Compute the unknown-token rate and class distribution shift per UTC day of ``received_at``.

    ``mix_distance`` is the total variation distance between the day's predictions and the priors.
    Both distributions sum to 1, so it equals the sum of the positive differences, and classes that
    were not predicted need no rows. Deliveries are deduplicated on all columns.
    """
    docs = deliveries.select(
        fingerprint(deliveries).alias("fingerprint"),
        utc_day(col("received_at")).alias("day"),
        one_line(col("text")).alias("text"),
    )
    daily_class_counts = (
        model.scorer()
        .score_rows(docs)
        .withColumn("predicted", class_at(best_slot(col("scores"))))
        .groupBy("day", "predicted.label", "predicted.prior")
        .agg(count("*").alias("n_rows"), *sum_columns("n_tokens", "n_known"))
    )
    share_diff = col("n_rows") / col("day_rows") - col("prior")
    n_unknown = F.sum(col("n_tokens") - col("n_known"))
    return (
        with_totals(daily_class_counts, ["day"], day_rows=F.sum("n_rows"))
        .groupBy("day")
        .agg(
            *sum_columns("n_rows", "n_tokens"),
            n_unknown.alias("n_unknown"),
            try_divide(n_unknown, F.sum("n_tokens")).alias("unknown_share"),
            F.sum(greatest(share_diff, lit(0.0))).alias("mix_distance"),
        )
    )


def estimate_class_mix(
    model: CountModel, docs: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Return each class's ``prior`` and its estimated ``share`` of the unlabeled documents.

    Counting predictions would be biased towards the priors. Expectation maximization removes that
    bias (Saerens et al., 2002): it reweights each document's posteriors by the current shares and
    averages them to get the next estimate. The documents are scored once; each iteration reads
    only their posteriors and aggregates them into one row.
    """
    scorer = model.scorer()
    class_probs = probabilities(col("scores"))
    posteriors = materialize(
        scorer.score_documents(docs).select(class_probs.alias("posterior"))
    )
    priors = col("classes.prior")
    lift = zip_with("shares", priors, lambda share, prior: share / prior)
    adjusted_probs = normalize_weights(
        zip_with("posterior", "lift", lambda prob, factor: prob * factor)
    )

    shares_df = scorer.rosters.rows.withColumn("shares", priors)
    for _ in range(n_iterations):
        with_lift_df = posteriors.withColumn("lift", shares_df.select(lift).scalar())
        reweighted_df = with_lift_df.select(adjusted_probs.alias("shares"))
        mean_df = scorer.with_classes(
            aggregate_arrays_elementwise(
                reweighted_df, [], "shares", "avg", scorer.n_classes
            )
        )
        shares_df = materialize(
            mean_df.withColumn("shares", coalesce("shares", priors))
        )
    class_info = class_at(col("slot"))
    return shares_df.select(
        "classes", posexplode("shares").alias("slot", "share")
    ).select(
        class_info["label"].alias("label"),
        class_info["prior"].alias("prior"),
        round_score(col("share")).alias("share"),
    )
