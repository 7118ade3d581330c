"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated, then partitioned into shards under several bit masks, chosen so that
any two within the radius share at least one shard. Each shard is indexed by BK-trees of bounded
size, and each tree is probed by its own members without a shuffle. The trees of an oversized shard
are also joined to its other members, by broadcast if they fit the budget and by shuffle otherwise.
Tasks reduce their matches to a spanning forest, so a group is never materialized as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wordprior.llm.bk_trees import build_trees, search_trees
from wordprior.llm.components import connected_components
from wordprior.llm.documents import prepare_texts
from wordprior.llm.ragged import RaggedArray
from wordprior.llm.tables import join_salted
from wordprior.llm.tasks import Columns, map_partitions, map_text_chunks
from wordprior.operators.joins import broadcast_if_small
from wordprior.workspace import materialize

HASH_SEED = 42

_N_BITS = 64
_UNRELATED_PER_SHARD = 256
_MAX_KEY_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tree_size: int = 1024,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` (64 bits, as a long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The result is exact for any
    ``tree_size``. Texts without words have fingerprint zero and so form one group; see
    :mod:`wordprior.llm` for how other irregular rows are handled.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        return chunk["doc_id"], [fingerprint(text, shingle_words) for text in texts]

    fingerprints = materialize(
        map_text_chunks(
            prepare_texts(docs), fingerprint_chunk, "doc_id long, fingerprint long"
        )
    )
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n_rows")
        )
    )
    trees = _build_shard_trees(unique_fingerprints, max_distance, tree_size)
    roots = connected_components(_find_near_duplicate_edges(trees, max_distance))
    groups = unique_fingerprints.join(roots, "node", "left").select(
        "fingerprint", "n_rows", coalesce("root", "node").alias("component_id")
    )
    return join_salted(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if over half of the shingles' XXH64 hashes have it set. ASCII letters are
    lower-cased, and a text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _N_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    With the bits split into ``radius + k`` blocks, at least ``k`` blocks must match exactly. Larger
    inputs use a larger ``k``, which reduces unrelated collisions at the cost of more masks.
    """
    for n_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = radius + n_key_blocks
        if n_fingerprints >> _N_BITS * n_key_blocks // n_blocks <= _UNRELATED_PER_SHARD:
            break
    blocks = [
        sum(1 << bit for bit in range(start, _N_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = np.array(
        [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _build_shard_trees(
    unique_fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build one BK-tree per row. Large shards split into ``n_trees`` of about ``tree_size`` each."""
    shard_keys = [
        xxhash64(lit(mask_idx), col("fingerprint").bitwiseAND(lit(mask)))
        for mask_idx, mask in enumerate(
            shard_masks(unique_fingerprints.count(), radius)
        )
    ]
    members = unique_fingerprints.select(
        "fingerprint", "node", explode(array(*shard_keys)).alias("shard")
    )
    shards = (
        members.groupBy("shard")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
        .withColumn("n_trees", ceil(col("n_rows") / tree_size))
    )
    grouped = (
        join_salted(members, shards, "shard")
        .groupBy(
            "shard", pmod(xxhash64("fingerprint"), "n_trees").alias("tree"), "n_trees"
        )
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .select("shard", "tree", "n_trees", "members.node", "members.fingerprint")
    )

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, build_trees(
                RaggedArray.of_lists(batch["fingerprint"])
            ).to_lists()

    schema = (
        "shard long, tree long, n_trees long,"
        " nodes array<long>, members array<long>, edges array<int>"
    )
    return materialize(map_partitions(grouped, build_partition_trees, schema))


def _find_near_duplicate_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``."""
    probe_columns = col("nodes").alias("probe_nodes"), col("members").alias("probes")
    probe_side = trees.filter(col("tree") > 0).select(
        "shard",
        explode(sequence(lit(0), col("tree") - 1)).alias("tree"),
        *probe_columns,
    )
    build_side = broadcast_if_small(trees.filter(col("tree") < col("n_trees") - 1))
    searches = trees.select("*", *probe_columns).unionByName(
        probe_side.join(build_side, ["shard", "tree"])
    )
    return map_partitions(
        searches, partial(_search_tree_batches, radius=radius), "a long, b long"
    )


def _search_tree_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    for batch in batches:
        nodes, members, edges, probe_nodes, probes = (
            RaggedArray.of_lists(batch[name])
            for name in ("nodes", "members", "edges", "probe_nodes", "probes")
        )
        node_ids = np.union1d(nodes.values, probe_nodes.values)
        member_idx, probe_idx = (
            np.searchsorted(node_ids, side.values) for side in (nodes, probe_nodes)
        )
        roots = np.arange(len(node_ids))
        for probe, member in search_trees(members, edges, probes, radius):
            roots = _union_sets(roots, probe_idx[probe], member_idx[member])
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield node_ids[non_roots], node_ids[roots[non_roots]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each item's root, its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
