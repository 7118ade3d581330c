"""BK-trees over 64-bit fingerprints. All trees of a batch are built and searched together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wordprior.llm.ragged import RaggedArray, concat_ranges, slice_by_budget

# An edge is stored as parent * _FAN_OUT + the Hamming distance to that parent.
_FAN_OUT = 65
_NO_EDGE = -1
_MAX_VISITS = 1 << 20


def build_trees(fingerprints: RaggedArray) -> RaggedArray:
    """Build one tree per row, rooted at its first fingerprint, and return each node's parent edge.

    Trees are built level by level: among the fingerprints at the same distance from a node, the
    first becomes its child and the rest are inserted below that child.
    """
    roots = fingerprints.offsets[fingerprints.rows]
    edges = np.full(len(roots), _NO_EDGE, np.int32)
    pending = np.flatnonzero(np.arange(len(roots)) != roots)
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * _FAN_OUT + _hamming_distances(
            fingerprints.values[pending], fingerprints.values[parents]
        )
        unique_keys, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_keys - roots[children] * _FAN_OUT
        pending = np.delete(pending, first_indices)
        parents = np.delete(children[inverse], first_indices)
    return RaggedArray(edges, fingerprints.offsets)


def search_trees(
    fingerprints: RaggedArray, edges: RaggedArray, queries: RaggedArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each row's tree and yield the indices of queries and fingerprints within ``radius``.

    By the triangle inequality, a query at distance ``d`` from a node only needs to visit children
    whose edge distance is between ``d - radius`` and ``d + radius``.
    """
    children = np.flatnonzero(edges.values != _NO_EDGE)
    edge_keys = (
        edges.values[children]
        + fingerprints.offsets[fingerprints.rows[children]] * _FAN_OUT
    )
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]

    tree_ids = queries.rows
    for batch in slice_by_budget(fingerprints.lengths[tree_ids], _MAX_VISITS):
        query_idx = np.arange(batch.start, batch.stop)
        node_idx = fingerprints.offsets[tree_ids[batch]]
        while len(query_idx):
            distance = _hamming_distances(
                queries.values[query_idx], fingerprints.values[node_idx]
            )
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            min_key = node_idx * _FAN_OUT + np.maximum(distance - radius, 0)
            max_key = node_idx * _FAN_OUT + np.minimum(distance + radius, _FAN_OUT - 1)
            starts = np.searchsorted(edge_keys, min_key)
            n_children = np.searchsorted(edge_keys, max_key, "right") - starts
            query_idx = np.repeat(query_idx, n_children)
            node_idx = children[concat_ranges(starts, n_children)]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
