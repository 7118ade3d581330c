"""Semi-supervised training on unlabelled documents with one row per ``doc_id``.

The labelled corpus is counted once, and the unlabelled documents are tokenized once into a word
matrix. Each iteration recomputes their counts and adds them to the labelled counts of the same
words. Counts of all other words never change and are only used when assembling a full model.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wordprior.functions.scores import DECIMALS
from wordprior.functions.text import distinct_words, scoring_tokens
from wordprior.operators.matrix import Block, WordMatrix, best_slots, chances
from wordprior.operators.model import CountModel
from wordprior.operators.scorer import Scorer
from wordprior.workspace import truncate_lineage


def self_train(
    start: CountModel,
    unlabelled: DataFrame,
    n_iterations: int = 3,
    min_margin: float = 5.0,
) -> list[tuple[CountModel, Scorer]]:
    """Run self-training and return ``(model, scorer)`` for the initial model and each iteration.

    Each iteration trains on the previous model's predictions with a margin of at least
    ``min_margin``. Pseudo-labels are recomputed every time, so early mistakes can be corrected.
    """

    def assign_pseudo_labels(scores: np.ndarray) -> np.ndarray:
        top_two = np.sort(scores, axis=0)[-2:]
        is_confident = (top_two[-1] - top_two[0]).round(DECIMALS) >= min_margin
        return (
            (np.arange(len(scores))[:, None] == best_slots(scores)) & is_confident
        ).astype(float)

    models = [start]
    freq_type = dict(start.counts.dtypes)["freq"]
    with _build_word_matrix(start, unlabelled) as matrix:
        counts = _PartitionedCounts(start, matrix)
        for _ in range(n_iterations):
            counts.renew(assign_pseudo_labels)
            models.append(counts.model(freq_type))
    return [(model, model.scorer()) for model in models]


def soft_train(
    start: CountModel, unlabelled: DataFrame, n_iterations: int = 5
) -> CountModel:
    """Train with expectation maximization, weighting each document by its class probabilities.

    The resulting counts are fractional (Nigam et al., 2000).
    """
    with _build_word_matrix(start, unlabelled) as matrix:
        counts = _PartitionedCounts(start, matrix)
        for _ in range(n_iterations):
            counts.renew(chances)
        return counts.model("double") if n_iterations else start


def _build_word_matrix(start: CountModel, docs: DataFrame) -> WordMatrix:
    """Build a document matrix of distinct ``words`` for counting and ``tokens`` for scoring."""
    texts = docs.select("doc_id", "text").dropna()
    n_classes = start.classes.count()
    return WordMatrix(
        texts, "doc_id", n_classes, words=distinct_words, tokens=scoring_tokens
    )


class _PartitionedCounts:
    """The current model, stored as partial word and document counts per block.

    A word's labelled counts are included in the partial counts of the block that owns the word.
    """

    def __init__(self, start: CountModel, matrix: WordMatrix):
        classes = start.classes.select("label", "n_docs").toArrow().sort_by("label")
        self._spark = start.counts.sparkSession
        self._matrix = matrix
        self._labels = classes["label"]
        self._label_kind = dict(start.counts.dtypes)["label"]
        self._labelled_sizes = self._sizes = classes["n_docs"].to_numpy().astype(float)

        n_classes = len(classes)
        in_matrix = col("block").isNotNull()
        slots = broadcast(self._per_class("slot", np.arange(n_classes)))
        indexed_words = truncate_lineage(
            start.words.join(matrix.vocabulary(), "word", "left")
        )
        self._unchanged = indexed_words.filter(~in_matrix).select(
            "label", "word", "freq"
        )
        matched = (
            indexed_words.filter(in_matrix)
            .join(slots, "label")
            .select("block", "slot", "column", "freq")
        )
        self._labelled, _ = matrix.keep("labelled", matrix.parts_of(matched))

        def init_counts(block: Block, labelled: dict) -> tuple[np.ndarray, float]:
            return (
                _add_labelled_counts(np.zeros((n_classes, len(block.words))), labelled),
                0.0,
            )

        self._adopt(init_counts)

    def renew(self, weight_fn: Callable[[np.ndarray], np.ndarray]) -> None:
        """Score the documents and recount them using the class weights from ``weight_fn``."""
        class_sizes = self._sizes[:, None]

        def update_counts(
            block: Block, labelled: dict, previous: tuple, totals: np.ndarray
        ) -> tuple:
            tokens = block.cells["tokens"]
            counts = block.completed(previous[0], totals)
            scores = tokens.per_text(np.log1p(counts, out=counts))
            scores += (
                np.log(class_sizes / class_sizes.sum())
                - np.log(class_sizes + 2) * tokens.lengths
            )
            weights = weight_fn(scores)
            return _add_labelled_counts(
                block.cells["words"].per_word(weights), labelled
            ), weights.sum(axis=1)

        if len(class_sizes):
            self._adopt(update_counts, self._shares, self._totals)

    def model(self, freq_type: str) -> CountModel:
        """Assemble the full model, with counts of the SQL type ``freq_type``."""
        labels = self._labels.combine_chunks()

        def to_columns(
            block: Block, partial_counts: tuple, totals: np.ndarray
        ) -> tuple:
            counts = block.completed(partial_counts[0], totals)
            slots, columns = block.entries(counts)
            return labels.take(slots), block.words.take(columns), counts[slots, columns]

        schema = f"label {self._label_kind}, word string, freq {freq_type}"
        updated_counts = self._matrix.table(
            to_columns, schema, self._shares, self._totals
        )
        class_sizes = self._per_class("freq", self._sizes).withColumn(
            "freq", col("freq").cast(freq_type)
        )
        word_counts = updated_counts.unionByName(self._unchanged)
        return CountModel(
            word_counts.unionByName(class_sizes, allowMissingColumns=True)
        )

    def _adopt(self, count_fn: Callable[..., tuple], *inputs: object) -> None:
        partial_counts = self._matrix.map(count_fn, self._labelled, *inputs)
        self._shares, partial_sizes = self._matrix.keep(
            "counts", partial_counts, itemgetter(1)
        )
        self._totals = self._matrix.shared_totals(self._shares, itemgetter(0))
        self._sizes = self._labelled_sizes + sum(partial_sizes)

    def _per_class(self, name: str, values: np.ndarray) -> DataFrame:
        labels = self._labels.combine_chunks()
        return self._spark.createDataFrame(pa.table({"label": labels, name: values}))


def _add_labelled_counts(
    counts: np.ndarray, labelled: dict[str, np.ndarray]
) -> np.ndarray:
    np.add.at(counts, (labelled["slot"], labelled["column"]), labelled["freq"])
    return counts
