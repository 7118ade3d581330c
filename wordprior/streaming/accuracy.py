"""Track live accuracy from a stream of deliveries and a stream of labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from wordprior.functions.arrays import explode_literals
from wordprior.functions.times import to_micros, utc_day
from wordprior.operators.corpus import union_with_key
from wordprior.operators.evaluation import with_accuracy
from wordprior.operators.groups import with_cumulative_sums, sum_columns
from wordprior.operators.joins import broadcast_if_small
from wordprior.sources.models import load_model
from wordprior.sources.versions import Changes, Table, Version
from wordprior.streaming.classification import PREDICTIONS, predict_new_deliveries
from wordprior.streaming.sink import get_nearby_days, start_append_stream
from wordprior.workspace import materialize, run_concurrently

LABELS = Table(
    "labels",
    "doc_id bigint, label string, labeled_at timestamp, day date",
    by_day="day",
)
DAILY_PAIRS = Table(
    "daily_pairs",
    "day date, n_pairs bigint, n_correct bigint",
    lambda parts: parts.groupBy("day").agg(*sum_columns("n_pairs", "n_correct")),
)

# A one-second bucket holds at most a million distinct microsecond timestamps.
_TIME_BUCKET_WIDTH = timedelta(seconds=1)


def track_accuracy(
    deliveries: DataFrame,
    annotations: DataFrame,
    model_folder: str,
    folder: str,
    every: str | None = None,
    within: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Match each delivery's prediction to its document's labels, up to ``within`` after receipt.

    Both sides are deduplicated and persisted, so arrival order does not matter. Each micro-batch
    adds the pairs in which at least one side is new. Read the result with
    :func:`compute_daily_accuracy`.
    """
    scorer = load_model(deliveries.sparkSession, model_folder).scorer()
    day = utc_day(coalesce("received_at", "labeled_at"))

    def process_batch(batch: DataFrame, version: Version) -> Changes:
        nearby_days = get_nearby_days(batch, day, within + timedelta(days=1))
        batch_doc_ids = broadcast_if_small(batch.select("doc_id").distinct())
        existing_predictions, existing_labels = (
            version.read(table, nearby_days).join(batch_doc_ids, "doc_id", "left_semi")
            for table in (PREDICTIONS, LABELS)
        )
        batch_deliveries = batch.filter(col("received_at").isNotNull()).select(
            *deliveries.columns
        )
        batch_labels = batch.select(
            "doc_id", "label", "labeled_at", day.alias("day")
        ).dropna()
        new_dfs = [
            predict_new_deliveries(scorer, batch_deliveries, existing_predictions),
            batch_labels.distinct().join(
                existing_labels, batch_labels.columns, "left_anti"
            ),
        ]
        new_predictions, new_labels = run_concurrently(
            batch.sparkSession, materialize, new_dfs
        )
        pair_counts = count_new_pairs(
            union_with_key(
                {True: new_predictions, False: existing_predictions}, "is_new"
            ),
            union_with_key({True: new_labels, False: existing_labels}, "is_new"),
            within,
        )
        return {
            PREDICTIONS: new_predictions,
            LABELS: new_labels,
            DAILY_PAIRS: pair_counts,
        }

    combined_stream = deliveries.unionByName(annotations, allowMissingColumns=True)
    return start_append_stream(combined_stream, folder, process_batch, every)


def count_new_pairs(
    predictions: DataFrame, labels: DataFrame, within: timedelta
) -> DataFrame:
    """Count prediction-label pairs where either side ``is_new``, per prediction ``day``.

    A range join would explode for documents with many deliveries and many labels. Instead, take a
    cumulative count of each document's labels over time: a prediction's pair count is the value at
    the end of its window minus the value just before the start. A second cumulative count, per
    class, gives the number of correct pairs.
    """
    is_new = col("is_new").cast("int")
    received_micros = "unix_micros(received_at)"
    window_bounds = expr(
        f"stack(2, {received_micros} - 1, -1, {received_micros} + {to_micros(within)}, 1)"
    )
    boundary_events = predictions.select(
        "*", window_bounds.alias("instant", "sign")
    ).select(
        "doc_id",
        col("predicted").alias("label"),
        "instant",
        "day",
        (col("sign") * is_new).alias("read_all"),
        (col("sign") * (1 - is_new)).alias("read_new"),
    )
    label_events = labels.select(
        "doc_id",
        "label",
        unix_micros("labeled_at").alias("instant"),
        lit(1).alias("n_all"),
        is_new.alias("n_new"),
    )
    partition_cols = ["doc_id", "per_class", "label"]
    value_cols = ["read_all", "read_new", "n_all", "n_new"]
    events = (
        boundary_events.unionByName(label_events, allowMissingColumns=True)
        .fillna(0, value_cols)
        .withColumn("per_class", explode_literals([False, True]))
        .withColumn("label", when(col("per_class"), col("label")).otherwise(""))
        .groupBy(*partition_cols, "instant", "day")
        .agg(*sum_columns(*value_cols))
    )
    pair_count_expr = "read_all * n_all_so_far + read_new * n_new_so_far"
    return (
        with_cumulative_sums(
            events,
            partition_cols,
            col("instant"),
            to_micros(_TIME_BUCKET_WIDTH),
            ["n_all", "n_new"],
        )
        .groupBy("day")
        .agg(
            expr(f"sum(if(per_class, 0, {pair_count_expr}))").alias("n_pairs"),
            expr(f"sum(if(per_class, {pair_count_expr}, 0))").alias("n_correct"),
        )
        .filter(col("n_pairs") > 0)
    )


def compute_daily_accuracy(version: Version) -> DataFrame:
    """Return ``n_pairs``, ``n_correct`` and ``accuracy`` per UTC date of ``received_at``."""
    return with_accuracy(version.read(DAILY_PAIRS), total="n_pairs")
