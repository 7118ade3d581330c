"""Predictions and probabilities derived from a document's array of class scores.

A scored row has two parallel arrays, ``classes`` and ``scores``, sorted by the labels' UTF-8 bytes.
A class index (or *slot*) is a zero-based position in these arrays. Floating-point sums depend on
summation order, so scores are compared at six decimal places and ties are broken by the lowest
index, which is the smallest label.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_position,
    col,
    element_at,
    exp,
    get,
    lit,
    log,
    nullif,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wordprior.functions.arrays import array_sum, let

DECIMALS = 6

_TIE_TOLERANCE = 2 * 10.0**-DECIMALS


def round_score(value: Column) -> Column:
    """Round a value to the precision used for comparing scores."""
    return F.round(value, DECIMALS)


def _is_tied(left: Column, right: Column) -> Column:
    # Rounding a double is slow, so only round values that are within the tolerance.
    is_close = F.abs(left - right) < _TIE_TOLERANCE
    return (left == right) | (is_close & (round_score(left) == round_score(right)))


def best_slot(scores: Column) -> Column:
    """Return the index of the top-scoring class, ignoring nulls, or null if all scores are null."""

    def first_tied_position(target: Column) -> Column:
        return array_position(
            transform(scores, lambda score: _is_tied(score, target)), True
        )

    # Lambdas are interpreted, so only run one if an earlier class scores close to the maximum.
    max_score = array_max(scores)
    max_position = array_position(scores, max_score).cast("int")
    has_near_tie = (
        max_score - array_max(F.slice(scores, 1, max_position - 1)) < _TIE_TOLERANCE
    )
    return (
        when(has_near_tie, let(max_score, first_tied_position).cast("int")).otherwise(
            max_position
        )
        - 1
    )


def mask_scores(scores: Column, is_allowed: Callable[[Column], Column]) -> Column:
    """Replace a score with null unless ``is_allowed(index)`` is true."""
    return transform(scores, lambda score, i: when(is_allowed(i), score))


def class_rank(scores: Column, index: Column) -> Column:
    """Return the one-based rank of the class at ``index`` among all classes."""
    class_score = get(scores, index)
    higher_ranked = F.filter(
        scores,
        lambda score, i: when(_is_tied(score, class_score), i < index).otherwise(
            score > class_score
        ),
    )
    return size(higher_ranked) + 1


def top_class_indices(scores: Column, n: int) -> Column:
    """Return the indices of the top ``n`` classes in descending score order."""

    def rank_candidates(cutoff: Column) -> Column:
        candidates = transform(
            scores,
            lambda score, i: when(
                (score > cutoff) | _is_tied(score, cutoff),
                struct((-round_score(score)).alias("order"), i.alias("slot")),
            ),
        )
        return F.slice(sort_array(array_compact(candidates)), 1, n)["slot"]

    return let(array_min(_top_scores(scores, n)), rank_candidates)


def _top_scores(scores: Column, n: int) -> Column:
    return F.slice(reverse(sort_array(scores)), 1, n)


def margin(scores: Column) -> Column:
    """Return the rounded difference between the top two scores, or 0 for a single class."""
    return let(
        _top_scores(scores, 2),
        lambda top_two: round_score(top_two[0] - element_at(top_two, -1)),
    )


def class_margins(scores: Column) -> Column:
    """Return each class's score minus the highest other score, or 0 for a single class."""

    def compute_margins(top_two: Column) -> Column:
        first = top_two[0]
        second = element_at(top_two, -1)
        return transform(
            scores, lambda score: score - when(score == first, second).otherwise(first)
        )

    return let(_top_scores(scores, 2), compute_margins)


def subtract_max(scores: Column) -> Column:
    """Shift the scores so that the maximum is 0, which keeps ``exp`` from underflowing."""
    return let(
        array_max(scores),
        lambda max_score: transform(scores, lambda score: score - max_score),
    )


def normalize_weights(weights: Column) -> Column:
    """Scale non-negative weights to sum to 1."""
    return let(
        weights,
        lambda values: let(
            array_sum(values),
            lambda total: transform(values, lambda value: value / total),
        ),
    )


def probabilities(scores: Column, temperature: float = 1.0) -> Column:
    """Return each class's posterior probability using a numerically stable softmax."""

    def exponentiate(max_score: Column) -> Column:
        return transform(scores, lambda score: exp((score - max_score) / temperature))

    return normalize_weights(let(array_max(scores), exponentiate))


def log_sum_exp(scores: Column) -> Column:
    """Return ``log(sum(exp(scores)))``. Subtracting it from a score gives a log probability."""

    def shifted_log_sum_exp(max_score: Column) -> Column:
        return max_score + log(
            aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - max_score))
        )

    return let(array_max(scores), shifted_log_sum_exp)


def class_at(index: Column) -> Column:
    """Return the class struct at ``index`` in a scored row, or null if the index is null."""
    return get("classes", index)


def class_index(label: Column) -> Column:
    """Return the index of a label in a scored row, or null if it is not a trained class."""
    position = array_position(col("classes.label"), label)
    return nullif(position, lit(0)).cast("int") - 1


def prediction_sort_key(label: Column, score: Column) -> Column:
    """Return a sort key that puts the best prediction first in ascending order."""
    return struct(
        (-round_score(score)).alias("order"),
        label.alias("label"),
        (-score).alias("exact"),
    )
