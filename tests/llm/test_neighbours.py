import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from wordprior.llm import queries
from wordprior.llm.neighbours import VectorIndex, nearest_neighbours
from wordprior.llm.partitioning import (
    MAX_IMBALANCE,
    PartitionRouter,
    partition_graph,
    build_knn_graph,
)


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {name: lit("extra") for name in ("part", "score", "rank")}
    )


def brute_force_neighbours(vectors: dict, k: int, every: int = 1) -> list[tuple]:
    def get_top_k(query):
        candidates = vectors.keys() - {query}
        scores = {
            n: math.fsum(a * b for a, b in zip(vectors[query], vectors[n]))
            for n in candidates
        }
        return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]

    query_ids = sorted(query for query in vectors if query % every == 0)
    return [
        (q, rank, *hit)
        for q in query_ids
        for rank, hit in enumerate(get_top_k(q), start=1)
    ]


def test_partitions_are_balanced_and_preserve_clusters():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((8, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (800, 16)
    )
    graph = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True), 10)
    partitions = partition_graph(graph, 8)
    probe_order = PartitionRouter.fit(points, 8).rank(points)
    assert np.bincount(partitions).max() <= MAX_IMBALANCE * 100
    assert (partitions[graph] == partitions[:, None]).mean() > 0.9
    assert (probe_order[graph, 0, None] == probe_order[:, None, :2]).any(
        axis=2
    ).mean() > 0.95


def test_exhaustive_search_is_exact_with_ties_multiple_blocks_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    vectors = {n: [1.0 + n % 2, *map(float, rng.integers(-3, 4, 3))] for n in range(90)}
    vectors |= dict.fromkeys(range(100, 150), [3.0, 3.0, 1.0, 0.0]) | {-7: [9.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        *vectors.items(),
        *enumerate(invalid, 200),
        (None, [5.0]),
        (3, vectors[3]),
        (4, [0.5]),
    ]
    index = VectorIndex.build(table(spark, rows), sample_size=100, block_rows=40)
    assert (index.router.n_parts, index.sizes.sum()) == (3, len(vectors))
    hits = index.search(table(spark, rows), k=5, n_probes=3).collect()
    assert sorted(map(tuple, hits)) == brute_force_neighbours(vectors, 5)
    large_k_hits = index.search(
        table(spark, [(0, vectors[0])]), k=500, n_probes=1
    ).collect()
    assert sorted(map(tuple, large_k_hits)) == brute_force_neighbours(
        vectors, 500, every=1000
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert nearest_neighbours(table(spark, rows), table(spark, rows)).collect() == []


def test_report_meets_recall_target(spark, data_root):
    data = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pydict()
    expected = brute_force_neighbours(
        dict(zip(data["vec_id"], data["embedding"])), 20, every=20
    )
    ground_truth = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    rows = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert len(rows) == len(ground_truth) and rows[0].n_probes < 32
    assert len(hits) / len(ground_truth) == pytest.approx(rows[0].measured_recall)
    assert rows[0].measured_recall >= 0.96
    assert all(
        abs(row.score - ground_truth[row.query_id, row.vec_id]) < 1e-14 for row in hits
    )
