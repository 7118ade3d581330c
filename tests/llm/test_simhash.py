import random
import re

import numpy as np
import pytest

from tests.helpers import get_query_plan
from tests.llm import brute_force, corpora
from wordprior.llm import queries
from wordprior.llm.bk_trees import build_trees, search_trees
from wordprior.llm.components import connected_components
from wordprior.llm.ragged import RaggedArray
from wordprior.llm.simhash import near_duplicate_groups, shard_masks


def collect_results(df) -> dict:
    return {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in df.collect()
    }


@pytest.mark.parametrize("radius", [0, 2, 4, 64])
def test_bk_tree_search_is_exact_within_hamming_radius(radius):
    rng = np.random.default_rng(0)
    values = rng.integers(-(2**63), 2**63, 300) & np.int64(-(2**63) + 0x0F0F0F)
    members = RaggedArray(values, np.array([0, 1, 120, 300]))
    probes = RaggedArray(values[::-1].copy(), np.array([0, 50, 50, 300]))
    hits = search_trees(members, build_trees(members), probes, radius)
    assert sorted(pair for batch in hits for pair in zip(*batch)) == [
        (probe, member)
        for probe, tree in enumerate(probes.rows)
        for member in range(*members.offsets[tree : tree + 2])
        if (int(probes.values[probe] ^ values[member]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10, 5), (10**8, 15), (10**10, 35)]
)
def test_at_least_one_mask_is_unaffected_by_four_bit_flips(n_fingerprints, n_masks):
    masks = shard_masks(n_fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_connected_components_of_long_chain_star_and_self_loop(spark, as_if_large):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 250)),
        (400, 400),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, roots_df.collect())) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 250), 300]),
    ]
    # A size estimate that multiplies with each join would stall the planner on longer chains.
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", get_query_plan(roots_df, "cost"))


def crowd() -> list[tuple]:
    base_text = corpora.generate_text("base", 400)
    near_duplicates = [
        (100 + n, corpora.apply_random_edits(base_text, n, 1 + n % 5))
        for n in range(150)
    ]
    return near_duplicates + [(300 + n, base_text.upper()) for n in range(40)]


def test_skewed_shards_are_searched_with_broadcast_trees(spark):
    expected = brute_force.simhash_groups(corpora.expected_texts_by_id(crowd()))
    assert 5 < len({root for _, root in expected.values()}) < 120
    assert (
        collect_results(
            near_duplicate_groups(corpora.table(spark, crowd()), tree_size=4)
        )
        == expected
    )


def test_edge_cases_with_trees_too_large_to_broadcast(spark, as_if_large):
    rows = corpora.edge_case_rows() + crowd()
    result = collect_results(
        near_duplicate_groups(corpora.table(spark, rows), tree_size=8)
    )
    assert result == brute_force.simhash_groups(corpora.expected_texts_by_id(rows))
    assert result[1] == result[2] == result[3] == (0, 1)


def test_empty_table(spark):
    assert collect_results(near_duplicate_groups(corpora.table(spark, []))) == {}


def test_report_matches_brute_force(spark, warehouse, warehouse_texts):
    assert sorted(map(tuple, queries.simhash_groups(spark, warehouse).collect())) == [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, (fingerprint, root) in brute_force.simhash_groups(
            warehouse_texts
        ).items()
    ]
