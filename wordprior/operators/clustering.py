"""Cluster unlabelled documents with spherical k-means to propose classes.

Centroids are stored as a table of (cluster, word) weights, so they cover the full vocabulary, and
documents are assigned to them by the same scorer used for classification. Assignments are
initialized from a hash of the text, so results do not depend on row order or partitioning.
Iterations run on a word matrix, so no per-document data is shuffled, and the centroid table is
written only once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod

from wordprior.functions.scores import DECIMALS
from wordprior.functions.text import distinct_words, has_words
from wordprior.operators.groups import top_n_per_group
from wordprior.operators.matrix import Block, WordMatrix, best_slots
from wordprior.operators.scorer import Scorer, with_prediction
from wordprior.workspace import materialize

# Relative floating-point error that can remain after subtracting all terms from a sum.
_TOLERANCE = 1e-9
_CENTROIDS_SCHEMA = (
    "word string, label int, freq bigint, mass double,"
    " word_docs bigint, rarity double, strength double"
)


@dataclass(frozen=True)
class Clusters:
    """A k-means model. ``centres`` holds each word's ``strength`` per cluster id (``label``)."""

    centres: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, n_clusters: int = 20, tolerance: float = 0.01
    ) -> Clusters:
        """Fit up to ``n_clusters`` on ``text``, deduplicated so repeats cannot form a cluster.

        Iteration stops when the fraction of reassigned texts is at most ``tolerance``, or when a
        previous assignment repeats, for example when two texts oscillate between clusters.
        """
        text = col("text")
        distinct_texts = docs.filter(has_words(text)).select("text").distinct()
        initial_assignments = materialize(distinct_texts).withColumn(
            "cluster", pmod(F.hash(text), lit(n_clusters))
        )
        with WordMatrix(
            initial_assignments, "text", n_clusters, words=distinct_words
        ) as matrix:
            initial_states = matrix.map(lambda block: _ClusterState(block, n_clusters))
            members, block_sizes = matrix.keep(
                "members", initial_states, lambda state: len(state.cluster)
            )
            n_texts, seen_signatures = sum(block_sizes), set()
            freq = matrix.shared_totals(members, attrgetter("freq"))
            idf_states = matrix.map(partial(_weigh, n_texts=n_texts), members, freq)
            members, _ = matrix.keep("members", idf_states)
            while True:
                mass = matrix.shared_totals(members, attrgetter("mass"))
                squared_norms = (
                    matrix.map(_compute_squared_norms, members, mass).values().sum()
                )
                reassigned = matrix.map(
                    partial(_reassign_clusters, squares=squared_norms), members, mass
                )
                members, block_stats = matrix.keep(
                    "members", reassigned, _ClusterState.outcome
                )
                signature = tuple(digest for _, digest in block_stats)
                if (
                    sum(n for n, _ in block_stats) <= tolerance * n_texts
                    or signature in seen_signatures
                ):
                    break
                seen_signatures.add(signature)
            members, _ = matrix.keep(
                "members", matrix.map(_update_cluster_counts, members)
            )
            totals = (
                matrix.shared_totals(members, attrgetter(name))
                for name in ("freq", "mass")
            )
            return cls(
                matrix.table(
                    _build_centroid_columns, _CENTROIDS_SCHEMA, members, *totals
                )
            )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the nearest ``cluster`` by cosine, or null if it has no words."""
        contains_words = has_words(col("text"))
        passthrough_cols = docs.drop("text").columns
        dot_products = self._scorer().score_rows(docs.filter(contains_words))
        cosines = expr(
            "zip_with(scores, classes, (product, c) -> product / sqrt(c.square))"
        )
        nearest = with_prediction(dot_products.withColumn("scores", cosines))
        return nearest.select(
            *passthrough_cols, col("predicted").alias("cluster")
        ).unionByName(
            docs.filter(~contains_words).drop("text"), allowMissingColumns=True
        )

    def typical_words(self, n: int = 20) -> DataFrame:
        """Return the top ``n`` words per cluster by ``strength``, for manual labelling."""
        top_words = top_n_per_group(
            self.centres, ["label"], [desc("strength"), col("word")], n
        )
        return top_words.select(
            col("label").alias("cluster"), "place", "word", "strength"
        )

    def _scorer(self) -> Scorer:
        """Build a scorer giving each centroid's dot product and squared norm (``square``)."""
        strength = col("strength")
        return Scorer.build(
            self.centres.groupBy("label").agg(
                F.sum(strength * strength).alias("square")
            ),
            self.centres.withColumn("weight", strength * col("rarity")),
            tokenizer=distinct_words,
        )


class _ClusterState:
    """The ``cluster`` assignments of a block's texts and their contribution to the centroids.

    A centroid is the sum of its texts' L2-normalized binary word vectors (``mass``), weighted by
    IDF (``rarity``). ``freq`` holds per-cluster document frequencies and is needed only before the
    first iteration and after the last.
    """

    def __init__(self, block: Block, n_clusters: int):
        self.labels = np.arange(n_clusters)[:, None]
        self.cluster = block.rows["cluster"]
        self.word_docs = self.rarity = None
        self.move(block, self.cluster)
        _update_cluster_counts(block, self)

    def move(self, block: Block, assignments: np.ndarray) -> None:
        words = block.cells["words"]
        self.n_moved, self.cluster = (
            int((assignments != self.cluster).sum()),
            assignments,
        )
        self.mass, self.freq = (
            words.per_word((self.labels == assignments) / words.lengths**0.5),
            None,
        )

    def outcome(self) -> tuple[int, bytes]:
        return self.n_moved, hashlib.sha256(self.cluster.tobytes()).digest()


def _update_cluster_counts(block: Block, members: _ClusterState) -> _ClusterState:
    members.freq = block.cells["words"].per_word(members.labels == members.cluster)
    return members


def _weigh(
    block: Block, members: _ClusterState, freq: np.ndarray, n_texts: int
) -> _ClusterState:
    members.word_docs = block.completed(members.freq, freq).sum(axis=0)
    members.rarity, members.freq = np.log((n_texts + 1) / members.word_docs), None
    return members


def _compute_squared_norms(
    block: Block, members: _ClusterState, mass: np.ndarray
) -> np.ndarray:
    """Return each centroid's partial squared norm over the words owned by this block."""
    return (
        (block.completed(members.mass, mass) * members.rarity)[:, block.owned] ** 2
    ).sum(axis=1)


def _reassign_clusters(
    block: Block, members: _ClusterState, mass: np.ndarray, squares: np.ndarray
) -> _ClusterState:
    """Reassign each text to its nearest centroid.

    Similarity to the current centroid is computed leave-one-out; otherwise the text's own rare
    words would bias it towards that cluster. A text moves only if another centroid is strictly
    closer.
    """
    words = block.cells["words"]
    current = members.cluster
    weights = members.rarity**2
    dot_products = (
        words.per_text(block.completed(members.mass, mass) * weights)
        / words.lengths**0.5
    )
    norms = np.sqrt(squares)[:, None]
    cosines = np.divide(
        dot_products, norms, out=np.full_like(dot_products, -np.inf), where=norms > 0
    )

    text_indices = np.arange(len(current))
    current_dot = dot_products[current, text_indices]
    self_dot = words.per_text(weights[None])[0] / words.lengths
    loo_squared_norms = np.maximum(
        squares[current] - 2 * current_dot + self_dot, _TOLERANCE * squares[current]
    )
    cosines[current, text_indices] = (current_dot - self_dot) / np.sqrt(
        loo_squared_norms
    )
    nearest = best_slots(cosines)
    is_closer = (cosines[nearest, text_indices] - cosines[current, text_indices]).round(
        DECIMALS
    ) > 0
    members.move(block, np.where(is_closer, nearest, current))
    return members


def _build_centroid_columns(
    block: Block, members: _ClusterState, freq: np.ndarray, mass: np.ndarray
) -> tuple:
    freq = block.completed(members.freq, freq)
    labels, word_indices = indices = block.entries(freq)
    mass = block.completed(members.mass, mass)[indices]
    idf = members.rarity[word_indices]
    doc_freq = members.word_docs[word_indices]
    return (
        block.words.take(word_indices),
        labels,
        freq[indices],
        mass,
        doc_freq,
        idf,
        mass * idf,
    )
