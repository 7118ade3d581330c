"""Grades text quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each text a latent quality score, and
ordered thresholds divide that scale into grades::

    P(grade >= grades[j + 1]) = sigmoid(weights . features - thresholds[j])

The features are words and word shapes (case, last character, length, and whether a word repeats
the previous one), so the model can also detect junk made of out-of-vocabulary words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from wordprior.llm.documents import prepare_texts
from wordprior.llm.fitting import SparseRows, sample_labelled_docs, minimize, sigmoid
from wordprior.llm.hashing import Words, count_features, mix64
from wordprior.llm.ragged import RaggedArray, run_start_mask
from wordprior.llm.tables import scratch_table
from wordprior.llm.tasks import Columns, map_text_chunks

# Lowercase letters, uppercase letters and digits each form one class; other ASCII maps to itself.
_BYTE_CLASSES = np.minimum(np.arange(256), 128)
for _first, _last in (b"az", b"AZ", b"09"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, ``thresholds`` between them and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_examples: int = 10_000,
        max_cells: int = 5_000_000,
        feature_bits: int = 17,
        penalty: float = 0.05,
    ) -> QualityModel:
        """Fit the model on ``ratings``, which maps ``doc_id`` to an integer ``grade``.

        Trains on at most ``max_examples`` full documents from :func:`sample_labelled_docs`, or
        fewer if their total feature count exceeds ``max_cells``. ``penalty`` is the L2
        regularisation strength. If all ratings are equal, the model always predicts that grade;
        with no ratings, it predicts grade 0.
        """

        def featurize(chunk: pa.RecordBatch) -> Columns:
            features = _extract_features(chunk["text"], feature_bits)
            return chunk["doc_id"], chunk["label"], *features.to_lists()

        sample = sample_labelled_docs(
            prepare_texts(docs), ratings, "grade", max_examples
        )
        schema = "doc_id long, grade int, columns array<int>, values array<float>"
        featurized = scratch_table(
            map_text_chunks(sample, featurize, schema), "examples"
        )
        examples = _collect_within_budget(featurized, max_cells)
        grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(
                np.append(grades, 0)[:1], np.empty(0), np.zeros(1 << feature_bits)
            )
        matrix = SparseRows.of_lists(examples["columns"], examples["values"])
        return cls(
            grades, *fit_cumulative_logit(matrix, 1 << feature_bits, levels, penalty)
        )

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and grade ``g``, plus a final column of zeros."""
        latent = _extract_features(texts, len(self.weights).bit_length() - 1).dot(
            self.weights
        )
        return sigmoid(
            latent[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with its ``expected_grade`` and ``tail_probability``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is ``selected`` if it is at
    least ``min_probability``. A null or empty text has no features, so its latent score is zero;
    see :mod:`wordprior.llm` for how other irregular rows are handled.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_chunk(chunk: pa.RecordBatch) -> Columns:
        grades = broadcast_model.value.grades
        tail_probs = broadcast_model.value.tails(chunk["text"])
        expected_grades = grades[0] + (tail_probs[:, 1:-1] * np.diff(grades)).sum(
            axis=1
        )
        return (
            chunk["doc_id"],
            expected_grades,
            tail_probs[:, np.searchsorted(grades, min_grade)],
        )

    schema = "doc_id long, expected_grade double, tail_probability double"
    return map_text_chunks(prepare_texts(docs), grade_chunk, schema).withColumn(
        "selected", col("tail_probability") >= min_probability
    )


def fit_cumulative_logit(
    matrix: SparseRows, n_columns: int, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. ``levels`` are 0-based.

    The gaps between thresholds are parameterised in log space, which keeps the thresholds ordered.
    """
    n_thresholds = levels.max()

    def get_increments(params: np.ndarray) -> np.ndarray:
        return np.append(params[0], np.exp(params[1:n_thresholds].clip(-30, 30)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        increments = get_increments(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        latent = matrix.dot(weights)
        # Avoid catastrophic cancellation: sigmoid(a) - sigmoid(b) = sigmoid(a) sigmoid(-b) (1 - exp(b - a)).
        lower_logit = thresholds[levels] - latent
        upper_logit = latent - thresholds[levels + 1]
        gap_factor = -np.expm1(-np.diff(thresholds))[levels]
        loss = (
            np.logaddexp(0, lower_logit)
            + np.logaddexp(0, upper_logit)
            - np.log(gap_factor)
        ).sum()

        lower_grad = sigmoid(lower_logit) + 1 / gap_factor - 1
        upper_grad = sigmoid(upper_logit) + 1 / gap_factor - 1
        threshold_grad = (
            np.bincount(levels, lower_grad)[1:] - np.bincount(levels, upper_grad)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        weight_grad = (
            matrix.column_sums(upper_grad - lower_grad, n_columns)
            + 2 * penalty * weights
        )
        return loss + penalty * weights @ weights, np.append(
            increment_grad, weight_grad
        )

    best_params = minimize(
        objective, np.zeros(n_thresholds + n_columns), tolerance=1e-4
    )
    return np.cumsum(get_increments(best_params)), best_params[n_thresholds:]


def _collect_within_budget(examples: DataFrame, max_cells: int) -> pa.Table:
    """Collect examples in sampling order, up to a total of ``max_cells`` features."""
    sample_key = xxhash64("doc_id")
    sizes = examples.select(
        sample_key.alias("turn"), size("columns").alias("n")
    ).toArrow()
    sorted_keys, n_cells = (
        column.to_numpy() for column in sizes.sort_by("turn").columns
    )
    over_budget_keys = sorted_keys[np.cumsum(n_cells) > max_cells]
    within_budget = (
        examples.filter(sample_key < int(over_budget_keys[0]))
        if len(over_budget_keys)
        else examples
    )
    return within_budget.toArrow().sort_by("doc_id")


def _extract_features(texts: pa.Array, n_bits: int) -> SparseRows:
    """Return hashed word and word-shape features, valued by the square root of term frequency."""
    words = Words.verbatim(texts)
    hashes = words.hashes()
    text_bytes = words.texts.values
    shapes = np.zeros(len(words.starts), np.int64)
    for shape_component in (
        _BYTE_CLASSES[text_bytes[np.minimum(words.starts + 1, words.ends - 1)]],
        _BYTE_CLASSES[text_bytes[words.ends - 1]],
        np.frexp(words.ends - words.starts)[1],
        run_start_mask(hashes.rows, hashes.values),
    ):
        shapes = shapes << 8 | shape_component
    columns, counts = count_features(
        n_bits, hashes, RaggedArray(mix64(shapes.view(np.uint64)), hashes.offsets)
    )
    return SparseRows(
        columns, np.sqrt(counts / hashes.lengths[columns.rows], dtype=np.float32)
    )
