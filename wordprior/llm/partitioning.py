"""Learns a partition of a vector space from a sample (Dong, Indyk, Razenshteyn, Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A
softmax classifier is then trained to predict which partitions contain a vector's neighbours, which
extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wordprior.llm.fitting import minimize

GRAPH_DEGREE = 10
MAX_IMBALANCE = 1.03

_SIMILARITY_BATCH_SIZE = 1 << 22
_POWER_ITERATIONS = 60
_REGULARIZATION = 1e-5


@dataclass(frozen=True)
class PartitionRouter:
    """A linear classifier over L2-normalised vectors. The last row of ``weights`` is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_parts: int) -> PartitionRouter:
        """Partition the sample's k-NN graph and fit to each row's neighbour distribution."""
        if n_parts == 1:
            return cls(np.zeros((sample.shape[1] + 1, 1)))
        features = _build_router_features(sample)
        graph = build_knn_graph(features[:, :-1].astype(np.float32), GRAPH_DEGREE)
        labels = partition_graph(graph, n_parts)
        neighbour_labels = np.column_stack([labels, labels[graph]])
        rows = np.arange(len(sample)).repeat(neighbour_labels.shape[1])
        targets = (
            _count_pairs(rows, neighbour_labels.ravel(), len(sample), n_parts)
            / neighbour_labels.shape[1]
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ params.reshape(-1, n_parts)
            logits -= logits.max(axis=1, keepdims=True)
            exp_logits = np.exp(logits)
            exp_sums = exp_logits.sum(axis=1, keepdims=True)
            loss = (np.log(exp_sums).sum() - np.vdot(targets, logits)) / len(features)
            gradient = (features.T @ (exp_logits / exp_sums - targets)).ravel() / len(
                features
            )
            return (
                loss + _REGULARIZATION * params @ params,
                gradient + 2 * _REGULARIZATION * params,
            )

        initial_params = np.zeros(features.shape[1] * n_parts)
        return cls(
            minimize(objective, initial_params, tolerance=1e-4).reshape(-1, n_parts)
        )

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.weights.shape[0] - 1

    @property
    def n_parts(self) -> int:
        """The number of partitions."""
        return self.weights.shape[1]

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, ordered by descending probability."""
        return np.argsort(
            -_build_router_features(vectors) @ self.weights, axis=1, kind="stable"
        ).astype(np.int32)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's ``degree`` nearest neighbours by inner product, excluding itself."""
    degree = min(degree, len(points) - 1)
    batches = []
    n_batches = len(points) ** 2 // _SIMILARITY_BATCH_SIZE + 1
    for rows in np.array_split(np.arange(len(points)), n_batches):
        similarities = points[rows] @ points.T
        similarities[np.arange(len(rows)), rows] = -np.inf
        batches.append(
            np.argpartition(similarities, -degree, axis=1)[:, -degree:].copy()
        )
    return np.concatenate(batches)


def partition_graph(graph: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection and greedy edge-cut refinement.

    Partition size is capped at :data:`MAX_IMBALANCE` times the average size, rounded up.
    """
    n_nodes = len(graph)
    sources = np.arange(n_nodes).repeat(graph.shape[1])
    edges = np.stack([np.append(sources, graph), np.append(graph, sources)])
    labels = _bisect(edges, n_nodes, n_parts, np.random.default_rng(0))

    order = np.argsort(edges[0], kind="stable")
    neighbours = np.split(edges[1][order], np.cumsum(np.bincount(edges[0]))[:-1])
    sizes = np.bincount(labels, minlength=n_parts)
    capacity = np.ceil(MAX_IMBALANCE * n_nodes / n_parts)
    moved = True
    while moved:
        moved = False
        edge_counts = _count_pairs(edges[0], labels[edges[1]], n_nodes, n_parts)
        for node in np.flatnonzero(
            edge_counts.max(axis=1) > edge_counts[np.arange(n_nodes), labels]
        ):
            neighbour_counts = np.bincount(labels[neighbours[node]], minlength=n_parts)
            current = labels[node]
            target = np.argmax(np.where(sizes < capacity, neighbour_counts, -1))
            if (
                neighbour_counts[target] > neighbour_counts[current]
                and sizes[target] < capacity
            ):
                sizes[current], sizes[target] = sizes[current] - 1, sizes[target] + 1
                labels[node], moved = target, True
    return labels


def _bisect(
    edges: np.ndarray, n_nodes: int, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph along the approximate second eigenvector of a lazy random walk."""
    labels = np.zeros(n_nodes, np.int64)
    if n_parts == 1:
        return labels
    degrees = np.bincount(edges[0], minlength=n_nodes) + 1
    eigenvector = rng.standard_normal(n_nodes)
    for _ in range(_POWER_ITERATIONS):
        eigenvector += (
            eigenvector + np.bincount(edges[0], eigenvector[edges[1]], n_nodes)
        ) / degrees
        eigenvector -= np.average(eigenvector, weights=degrees)
    n_left = n_parts // 2
    is_left = (
        np.argsort(np.argsort(eigenvector, kind="stable")) < n_nodes * n_left // n_parts
    )
    for mask, label_offset, n_subparts in (
        (is_left, 0, n_left),
        (~is_left, n_left, n_parts - n_left),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _bisect(
            subgraph_edges, mask.sum(), n_subparts, rng
        )
    return labels


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    return np.bincount(
        rows * n_columns + columns, minlength=n_rows * n_columns
    ).reshape(n_rows, -1)


def _build_router_features(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors and append a bias column. Pre-scaling avoids overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return np.column_stack([scaled / norms, np.ones(len(vectors))])
