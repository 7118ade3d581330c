"""Approximate maximum inner product search over learned partitions.

A router is trained on a bounded sample (see :mod:`wordprior.llm.partitioning`) and assigns each
vector to its most probable partition. A query probes several of its most probable partitions, and
the candidates are reranked by exact inner product. The number of probes is calibrated against a
brute-force search. Each partition's vectors and queries are split into blocks, so skew from
duplicate vectors or a hot partition does not overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wordprior.llm.documents import deduplicate_by_key
from wordprior.llm.partitioning import PartitionRouter
from wordprior.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from wordprior.llm.tables import scratch_table
from wordprior.llm.tasks import (
    Columns,
    parse_arrow_schema,
    to_record_batch,
    map_partitions,
)
from wordprior.operators.groups import top_n_per_group
from wordprior.operators.joins import broadcast_if_small
from wordprior.workspace import materialize

_SAMPLES_PER_PARTITION = 32
_MIN_PARTITIONS = 32
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``vectors`` partitioned by ``part``, with its ``router`` and partition ``sizes``.

    Vectors are excluded if they are null, all zero, have a null or non-finite component, or have
    no id. For duplicate ids, the greatest vector is kept. Shorter vectors are zero-padded. The same
    rules apply to queries, and other columns are ignored.
    """

    vectors: DataFrame
    router: PartitionRouter
    sizes: np.ndarray
    block_rows: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_size: int = 16_384, block_rows: int = 2_048
    ) -> VectorIndex:
        """Index all ``vec_id`` and ``embedding`` rows, training on at most ``sample_size`` of them.

        The partition count grows with the square root of the row count, limited by the sample size.
        """
        valid_df = _get_valid_embeddings(embeddings)
        n_rows, n_dimensions = valid_df.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        sample = valid_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        target_partitions = max(_MIN_PARTITIONS, math.isqrt(n_rows) // 8)
        router = PartitionRouter.fit(
            _matrix(sample["embedding"].combine_chunks(), n_dimensions or 1),
            max(1, min(target_partitions, len(sample) // _SAMPLES_PER_PARTITION)),
        )

        def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                ranked_parts = router.rank(
                    _matrix(batch["embedding"], router.n_dimensions)
                )
                yield *batch.columns, ranked_parts[:, 0]

        assigned_df = map_partitions(
            valid_df, assign_partitions, f"{_get_vector_schema(valid_df)}, part int"
        )
        vectors = scratch_table(assigned_df, "vectors")
        sizes = np.zeros(router.n_parts, np.int64)
        for part, size in vectors.groupBy("part").count().collect():
            sizes[part] = size
        return cls(vectors, router, sizes, block_rows)

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 512
    ) -> np.ndarray:
        """Return recall@k for each number of probes, starting at 1.

        The ground truth is a brute-force search of all vectors for at most ``max_queries`` queries.
        """
        query_sample = materialize(
            _get_valid_embeddings(queries)
            .orderBy(F.hash("vec_id"), "vec_id")
            .limit(max_queries)
        )
        routed_queries = self._route(query_sample, k, self.router.n_parts)
        routes = broadcast_if_small(
            routed_queries.select(col("vec_id").alias("query_id"), "parts")
        )
        ground_truth = self._rerank(routed_queries, k).join(routes, "query_id")
        hits = np.zeros(self.router.n_parts)
        for probe, n in (
            ground_truth.groupBy(array_position("parts", col("part"))).count().collect()
        ):
            hits[probe - 1] = n
        return np.cumsum(hits) / hits.sum() if hits.any() else np.ones(len(hits))

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its top ``n_probes`` partitions.

        The query's own id is excluded, and more partitions are probed if these hold too few
        vectors. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision inner
        product as ``score``. Ties are broken by ascending id.
        """
        return self._rerank(
            self._route(_get_valid_embeddings(queries), k, n_probes), k
        ).drop("part")

    def _route(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Add a ``parts`` column listing the partitions each query probes, most probable first."""
        router, sizes = self.router, self.sizes

        def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                ranked_parts = router.rank(
                    _matrix(batch["embedding"], router.n_dimensions)
                )
                n_prior_candidates = (
                    np.cumsum(sizes[ranked_parts], axis=1) - sizes[ranked_parts]
                )
                probe_mask = (np.arange(router.n_parts) < n_probes) | (
                    n_prior_candidates <= k
                )
                parts = RaggedArray(
                    ranked_parts[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
                )
                yield *batch.columns, parts.to_lists()

        schema = f"{_get_vector_schema(queries)}, parts array<int>"
        return materialize(map_partitions(queries, route_batches, schema))

    def _rerank(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Score all query and vector block pairs per partition and keep each query's top ``k``."""
        probes = routed_queries.select(
            "vec_id", "embedding", explode("parts").alias("part")
        )
        n_queries = np.zeros_like(self.sizes)
        for part, n in probes.groupBy("part").count().collect():
            n_queries[part] = n
        n_blocks = {
            name: lit(-(-sizes // self.block_rows))[col("part")]
            for name, sizes in (
                ("vector_block", self.sizes),
                ("query_block", n_queries),
            )
        }

        def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
            return (
                df.filter(n_blocks[other_block_col] > 0)
                .withColumn(block_col, pmod(xxhash64("vec_id"), n_blocks[block_col]))
                .withColumn(
                    other_block_col,
                    explode(sequence(lit(0), n_blocks[other_block_col] - 1)),
                )
                .groupBy("part", *n_blocks)
            )

        n_dimensions = self.router.n_dimensions
        arrow_schema = parse_arrow_schema(_NEIGHBOURS_SCHEMA)

        def search_block_pair(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            if not len(queries) or not len(vectors):
                return arrow_schema.empty_table()
            return pa.table(
                to_record_batch(
                    _find_nearest_neighbours(queries, vectors, k, n_dimensions),
                    arrow_schema,
                )
            )

        candidates = (
            group_by_block_pair(probes, "query_block", "vector_block")
            .cogroup(group_by_block_pair(self.vectors, "vector_block", "query_block"))
            .applyInArrow(search_block_pair, _NEIGHBOURS_SCHEMA)
        )
        top_k = top_n_per_group(
            candidates, ["query_id"], [desc("score"), col("vec_id")], k
        )
        return top_k.select(
            "query_id", col("place").alias("rank"), "vec_id", "score", "part"
        )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.96
) -> DataFrame:
    """Build a :class:`VectorIndex` and search it with the fewest probes that reach the recall.

    The result includes ``n_probes`` and ``measured_recall`` columns. Empty inputs produce no rows.
    """
    index = VectorIndex.build(embeddings)
    recall = index.recall_by_probes(queries, k)
    n_probes = min(int(np.searchsorted(recall, target_recall)) + 1, len(recall))
    return index.search(queries, k, n_probes).withColumns(
        {"n_probes": lit(n_probes), "measured_recall": lit(float(recall[n_probes - 1]))}
    )


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < math.inf, lit(False))

    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_key(
        df.filter(
            forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
        ),
        "vec_id",
        "embedding",
    )


def _get_vector_schema(vectors: DataFrame) -> str:
    return (
        f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    )


def _matrix(embeddings: pa.Array, n_dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``n_dimensions``.

    Truncation is safe because components beyond the index's dimensions would be multiplied by zero.
    """
    ragged = RaggedArray.of_lists(embeddings)
    matrix = np.zeros((len(ragged), ragged.lengths.max(initial=n_dimensions)))
    matrix[np.arange(matrix.shape[1]) < ragged.lengths[:, None]] = ragged.values
    return matrix[:, :n_dimensions]


def _find_nearest_neighbours(
    queries: pa.Table, vectors: pa.Table, k: int, n_dimensions: int
) -> Columns:
    """Return the ``k`` nearest vectors for each query.

    Rounding in a matrix product varies by position, so it is only used to select candidates. Final
    scores are summed one component at a time so that identical vectors tie exactly.
    """
    vectors = vectors.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix, vector_matrix = (
        _matrix(table["embedding"].combine_chunks(), n_dimensions)
        for table in (queries, vectors)
    )
    # Among identical vectors, only the k + 1 with the smallest ids can be in any query's top k.
    group_ids = np.unique(
        vector_matrix.copy().view(f"V{8 * n_dimensions}").ravel(), return_inverse=True
    )[1]
    group_order = np.argsort(group_ids, kind="stable")
    candidate_idx = group_order[_first_n_per_group(group_ids[group_order], k + 1)]
    vec_ids = vec_ids[candidate_idx]
    vector_matrix = vector_matrix[candidate_idx]

    approx_scores = query_matrix @ vector_matrix.T
    n_top = min(k + 1, len(vector_matrix))
    error_bounds = (
        4
        * n_dimensions
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(vector_matrix).max(axis=0))
    )
    thresholds = np.partition(approx_scores, -n_top, axis=1)[:, -n_top] - error_bounds
    query_idx, vector_idx = np.nonzero(
        ~(approx_scores < thresholds[:, None]) & (query_ids[:, None] != vec_ids)
    )

    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(query_matrix.T, vector_matrix.T):
        scores += query_component[query_idx] * vector_component[vector_idx]
    order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
    top_k = order[_first_n_per_group(query_idx[order], k)]
    part = np.full(len(top_k), vectors["part"][0].as_py())
    return query_ids[query_idx[top_k]], vec_ids[vector_idx[top_k]], scores[top_k], part


def _first_n_per_group(group_ids: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` members of each group. ``group_ids`` must be sorted."""
    sizes = np.bincount(group_ids)
    return concat_ranges(lengths_to_offsets(sizes)[:-1], np.minimum(sizes, n))
