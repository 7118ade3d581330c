"""Evaluation metrics over *outcomes*: rows with a true ``label`` and a ``predicted`` class.

Each metric first aggregates the outcomes into counts, so the cost of the remaining steps depends
only on the number of classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    grouping_id,
    lit,
    min_by,
    raise_error,
    struct,
    try_divide,
    when,
)

from wordprior.operators.groups import sum_columns, with_totals

# Minimum token count for each length bucket.
LENGTH_BUCKETS = {"short": 0, "medium": 10, "long": 50, "huge": 500}


def is_correct() -> Column:
    """Return whether the prediction matches the true label, or null if there is no true label."""
    return col("label") == col("predicted")


def join_true_labels(
    predictions: DataFrame, true_labels: DataFrame, strict: bool = True
) -> DataFrame:
    """Add the true ``label`` and a ``correct`` flag to each prediction.

    ``true_labels`` has one row per ``doc_id``. An unmatched prediction fails the job if
    ``strict``, and gets nulls otherwise.
    """
    joined_df = predictions.join(
        true_labels.select("doc_id", "label"), "doc_id", "left"
    )
    if strict:
        error_message = format_string(
            "document %s has a prediction but no true label", "doc_id"
        )
        joined_df = joined_df.filter(
            coalesce("label", raise_error(error_message)).isNotNull()
        )
    return joined_df.withColumn("correct", is_correct())


def count_correct(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_total`` and ``n_correct`` per group, counting only outcomes with a true label."""
    return outcomes.groupBy(*by).agg(*_accuracy_count_aggs())


def _accuracy_count_aggs() -> list[Column]:
    return [count("label").alias("n_total"), count_if(is_correct()).alias("n_correct")]


def with_accuracy(
    counts: DataFrame, right: str = "n_correct", total: str = "n_total"
) -> DataFrame:
    """Add ``accuracy``, which is null when the total is zero."""
    return counts.withColumn("accuracy", try_divide(right, total))


def accuracy(outcomes: DataFrame) -> DataFrame:
    """Return a single row with ``n_correct``, ``n_total`` and ``accuracy``."""
    return compute_accuracy_and_coverage(outcomes).drop("n_unlabeled")


def compute_accuracy_and_coverage(outcomes: DataFrame) -> DataFrame:
    """Return :func:`accuracy` plus ``n_unlabeled``, the count of predictions with no true label."""
    counts = outcomes.agg(
        *_accuracy_count_aggs(), count_if(col("label").isNull()).alias("n_unlabeled")
    )
    return with_accuracy(counts).select(
        "n_correct", "n_total", "accuracy", "n_unlabeled"
    )


def compute_confusion_counts(outcomes: DataFrame) -> DataFrame:
    """Compute ``n_docs`` for each observed pair of true label and prediction."""
    return outcomes.groupBy("label", "predicted").agg(count("*").alias("n_docs"))


def compute_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Return :func:`compute_confusion_counts` with each pair's ``share`` of its true label."""
    cells = with_totals(
        compute_confusion_counts(outcomes), ["label"], n_true=F.sum("n_docs")
    )
    return cells.withColumn("share", col("n_docs") / col("n_true")).drop("n_true")


def _count_outcomes_per_class(outcomes: DataFrame, classes: DataFrame) -> DataFrame:
    """Count outcomes per trained or observed label; ``n_train`` is null for untrained labels."""
    stacked_counts = expr(
        "stack(2, label, n_docs, 0L, if(label = predicted, n_docs, 0L), predicted, 0L, n_docs, 0L)"
    )
    count_columns = ["n_true", "n_predicted", "n_correct"]
    train_counts = classes.select("label", col("n_docs").alias("n_train"))
    return (
        compute_confusion_counts(outcomes)
        .select(stacked_counts.alias("label", *count_columns))
        .unionByName(train_counts, allowMissingColumns=True)
        .groupBy("label")
        .agg(*sum_columns(*count_columns, "n_train"))
        .fillna(0, count_columns)
    )


def _f1_score() -> Column:
    return try_divide(2 * col("n_correct"), col("n_true") + col("n_predicted"))


def compute_per_class_metrics(outcomes: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every trained class and every ground-truth label."""
    metrics = {
        "precision": try_divide("n_correct", "n_predicted"),
        "recall": try_divide("n_correct", "n_true"),
        "f1": _f1_score(),
    }
    return (
        _count_outcomes_per_class(outcomes, classes)
        .drop("n_train")
        .withColumns(metrics)
    )


def compute_summary_metrics(outcomes: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row with macro F1, weighted F1, Cohen's kappa and majority-class accuracy.

    Macro F1 excludes labels not seen in training, so that misspelled labels do not lower it.
    """
    n_true, n_total = col("n_true"), F.sum("n_true")
    is_trained = col("n_train").isNotNull()
    observed_agreement = try_divide(F.sum("n_correct"), n_total)
    expected_agreement = try_divide(
        F.sum(n_true.cast("double") * col("n_predicted")), F.pow(n_total, 2)
    )
    majority_sort_key = when(is_trained, struct(-col("n_train"), "label"))
    return _count_outcomes_per_class(outcomes, classes).agg(
        coalesce(n_total, lit(0)).alias("n_total"),
        avg(when(is_trained, _f1_score())).alias("macro_f1"),
        try_divide(F.sum(n_true * _f1_score()), n_total).alias("weighted_f1"),
        try_divide(
            observed_agreement - expected_agreement, 1 - expected_agreement
        ).alias("kappa"),
        try_divide(min_by(n_true, majority_sort_key), n_total).alias(
            "baseline_accuracy"
        ),
    )


def compute_accuracy_by_source_and_length(outcomes: DataFrame) -> DataFrame:
    """Compute accuracy per ``source`` and ``n_tokens`` bucket; ``level`` identifies subtotals."""
    buckets_desc = reversed(LENGTH_BUCKETS.items())
    bucket = coalesce(
        *(
            when(col("n_tokens") >= min_tokens, name)
            for name, min_tokens in buckets_desc
        )
    )
    level = lit(["both", "source", "length", "all"])[grouping_id().cast("int")]
    cube = (
        count_correct(
            outcomes.withColumn("length_band", bucket), ["source", "length_band"]
        )
        .cube("source", "length_band")
        .agg(
            level.alias("level"),
            F.sum("n_total").alias("n_lines"),
            *sum_columns("n_correct"),
        )
        .select("level", "source", "length_band", "n_lines", "n_correct")
    )
    return with_accuracy(cube, total="n_lines")


def with_baseline(
    outcomes: DataFrame, variant_column: str, baseline_variant: str
) -> DataFrame:
    """Add ``baseline``, the prediction of ``baseline_variant`` for the same document."""
    baseline_prediction = F.max(
        when(col(variant_column) == baseline_variant, col("predicted"))
    )
    return with_totals(outcomes, ["doc_id"], baseline=baseline_prediction)
