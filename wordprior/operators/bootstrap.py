"""Bootstrap confidence intervals for accuracy and macro F1."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from wordprior.functions.arrays import explode_literals
from wordprior.operators.evaluation import compute_confusion_counts
from wordprior.operators.groups import sum_columns

_RESAMPLES_PER_TASK = 1000


def metric_intervals(
    predictions: DataFrame,
    classes: DataFrame,
    level: float = 0.95,
    n_resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return each ``metric``'s exact ``estimate`` and its ``low`` and ``high`` confidence bounds.

    Both metrics depend only on the confusion matrix, and sampling documents with replacement is
    equivalent to one multinomial draw over its cells. Tasks therefore resample the matrix, whose
    size depends only on the number of trained classes, and the documents are scanned once.
    """
    trained_labels = classes.select("label", col("label").alias("truth"))
    confusion_counts = (
        compute_confusion_counts(predictions)
        .join(trained_labels, "label", "left")
        .groupBy("truth", "predicted")
        .agg(*sum_columns("n_docs"))
    )
    resamples = (
        confusion_counts.withColumn(
            "first", explode_literals(range(0, n_resamples, _RESAMPLES_PER_TASK))
        )
        .groupBy("first")
        .applyInArrow(
            _make_resampler(n_resamples, seed),
            "drawn boolean, accuracy double, macro_f1 double",
        )
    )
    value = col("value")
    is_resample = col("drawn")
    tail_prob = (1 - level) / 2
    return (
        resamples.unpivot("drawn", ["accuracy", "macro_f1"], "metric", "value")
        .groupBy("metric")
        .agg(
            F.max(when(~is_resample, value)).alias("estimate"),
            percentile(when(is_resample, value), tail_prob).alias("low"),
            percentile(when(is_resample, value), 1 - tail_prob).alias("high"),
        )
    )


def _make_resampler(n_resamples: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Build a self-contained resampling function, so executors don't need this package."""

    def resample(confusion_counts: pa.Table) -> pa.Table:
        confusion_counts = confusion_counts.sort_by(
            [("truth", "ascending"), ("predicted", "ascending")]
        )
        offset = confusion_counts["first"][0].as_py()
        observed = np.array(confusion_counts["n_docs"].to_pylist())
        label_ids = {None: 0}
        y_true, y_pred = (
            np.array(
                [
                    label_ids.setdefault(label, len(label_ids))
                    for label in confusion_counts[column].to_pylist()
                ]
            )
            for column in ("truth", "predicted")
        )

        def sum_by_trained_class(
            class_ids: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            return np.bincount(class_ids, counts, len(label_ids))[1:]

        def compute_metrics(counts: np.ndarray) -> dict[str, float]:
            true_positives = sum_by_trained_class(y_true, counts * (y_true == y_pred))
            denominator = sum_by_trained_class(y_true, counts) + sum_by_trained_class(
                y_pred, counts
            )
            f1 = 2 * true_positives[denominator > 0] / denominator[denominator > 0]
            return {
                "accuracy": true_positives.sum() / counts.sum(),
                "macro_f1": f1.mean(),
            }

        rng = np.random.default_rng([seed, offset])
        n_docs = observed.sum()
        rows = [{"drawn": False, **compute_metrics(observed)}]
        for _ in range(min(_RESAMPLES_PER_TASK, n_resamples - offset)):
            rows.append(
                {
                    "drawn": True,
                    **compute_metrics(rng.multinomial(n_docs, observed / n_docs)),
                }
            )
        return pa.Table.from_pylist(rows)

    return resample
