"""Evaluate probability calibration and correct it with temperature scaling.

The input is the output of :meth:`Scorer.score_documents` for labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    log,
)

from wordprior.functions.arrays import explode_literals
from wordprior.functions.scores import (
    subtract_max,
    best_slot,
    probabilities,
    round_score,
    class_index,
)
from wordprior.operators.evaluation import is_correct, with_accuracy
from wordprior.operators.scorer import with_prediction
from wordprior.workspace import materialize

MIN_TEMPERATURE = 0.1
MAX_TEMPERATURE = 1000.0

_INITIAL_TEMPERATURES = (MAX_TEMPERATURE, 10.0, 1.0, MIN_TEMPERATURE)
_RELATIVE_TOLERANCE = 1e-9
# Score differences below this are floating-point noise caused by summation order.
_NOISE_TOLERANCE = 1e-9


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return accuracy and mean confidence for equal-width bins of the top class probability."""
    scores = col("scores")
    confidence = round_score(probabilities(scores)[best_slot(scores)])
    bin_index = floor(col("confidence").cast("decimal(7, 6)") * n_bins)
    bins = (
        with_prediction(scored)
        .withColumn("confidence", confidence)
        .groupBy(least(bin_index.cast("int"), lit(n_bins - 1)).alias("bin"))
        .agg(
            count("*").alias("n_docs"),
            count_if(is_correct()).alias("n_correct"),
            avg("confidence").alias("mean_confidence"),
        )
    )
    return with_accuracy(bins, total="n_docs")


@dataclass(frozen=True)
class Calibration:
    """A fitted temperature and the mean log loss before and after scaling; None for empty input."""

    n_docs: int
    temperature: float | None = None
    loss_before: float | None = None
    loss_after: float | None = None

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the fields as a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            *(
                lit(value).cast("long" if name == "n_docs" else "double").alias(name)
                for name, value in asdict(self).items()
            )
        )


def fit_temperature(scored: DataFrame) -> Calibration:
    """Fit the temperature (score divisor) that minimizes the log loss of the true classes.

    The loss is convex in the inverse temperature. One pass over the documents brackets the
    minimum, and a few more take Newton steps, falling back to bisection when a step would leave
    the bracket. Documents whose true label was not seen in training are excluded.
    """
    shifted_scores = materialize(
        scored.select(
            subtract_max(col("scores")).alias("gaps"),
            class_index(col("label")).alias("truth"),
        )
    ).filter(col("truth").isNotNull())
    grid = _compute_loss_curve(
        shifted_scores, [1 / temperature for temperature in _INITIAL_TEMPERATURES]
    )
    if not grid:
        return Calibration(0)

    baseline = grid[_INITIAL_TEMPERATURES.index(1.0)]
    if baseline.widest_gap < _NOISE_TOLERANCE:
        best = baseline
    elif grid[-1].slope <= 0:
        best = grid[-1]
    elif grid[0].slope >= 0:
        best = grid[0]
    else:
        upper_index = next(index for index, point in enumerate(grid) if point.slope > 0)
        best = _minimize_loss(shifted_scores, grid[upper_index - 1], grid[upper_index])
    return Calibration(
        baseline.n_docs,
        1 / best.sharpness,
        baseline.loss,
        min(best.loss, baseline.loss),
    )


def _minimize_loss(
    shifted_scores: DataFrame, lower_point: Row, upper_point: Row
) -> Row:
    low = lower_point.sharpness
    high = upper_point.sharpness
    point = min(lower_point, upper_point, key=lambda endpoint: endpoint.loss)
    while high - low > _RELATIVE_TOLERANCE * high:
        step = point.slope / point.curvature if point.curvature > 0 else math.inf
        if abs(step) <= _RELATIVE_TOLERANCE * point.sharpness:
            break
        candidate = point.sharpness - step
        [point] = _compute_loss_curve(
            shifted_scores,
            [candidate if low < candidate < high else math.sqrt(low * high)],
        )
        low, high = (
            (low, point.sharpness) if point.slope > 0 else (point.sharpness, high)
        )
    return point


def _compute_loss_curve(
    shifted_scores: DataFrame, inverse_temperatures: Sequence[float]
) -> list[Row]:
    """Return the loss and its first two derivatives per inverse temperature, in ascending order."""
    moments = expr("""
        aggregate(
          transform(gaps, gap -> struct(gap AS gap, exp(sharpness * gap) AS weight)),
          struct(0D AS total, 0D AS first, 0D AS second),
          (m, c) -> struct(
            m.total + c.weight AS total,
            m.first + c.weight * c.gap AS first,
            m.second + c.weight * c.gap * c.gap AS second))
        """)
    normalizer = col("moments.total")
    true_score = col("gaps")[col("truth")]
    mean_score = col("moments.first") / normalizer
    curve = (
        shifted_scores.withColumn("sharpness", explode_literals(inverse_temperatures))
        .withColumn("moments", moments)
        .groupBy("sharpness")
        .agg(
            count("*").alias("n_docs"),
            avg(log(normalizer) - col("sharpness") * true_score).alias("loss"),
            avg(mean_score - true_score).alias("slope"),
            avg(col("moments.second") / normalizer - mean_score * mean_score).alias(
                "curvature"
            ),
            F.max(-array_min("gaps")).alias("widest_gap"),
        )
    )
    return sorted(curve.collect())
