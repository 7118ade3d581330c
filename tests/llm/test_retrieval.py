import tracemalloc

import numpy as np
import pytest

from tests.llm import corpora
from wordprior.llm import retrieval
from wordprior.llm.documents import prepare_texts
from wordprior.llm.retrieval import CorpusIndex, TermStatistics


def test_rankings_are_merged_without_copying_all_candidates(spark, vocabulary):
    n_docs = 1500
    texts_df = prepare_texts(
        corpora.table(spark, [(n, f"own{n} pair{n // 2}") for n in range(n_docs)])
    )
    index = CorpusIndex(
        texts_df, TermStatistics.gather(texts_df), vocabulary, shard_bytes=100_000
    )
    tracemalloc.start()
    try:
        rankings = index.rankings(
            np.arange(n_docs), np.ones(n_docs, bool), depth=n_docs
        )
        summaries = [(len(ranking), *ranking[:2]) for ranking in rankings]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert summaries == [(n_docs, n, n ^ 1) for n in range(n_docs)]
    # Each collected candidate takes 12 bytes; a merged copy would take 16.
    assert peak_bytes < 13 * n_docs**2


def test_pruned_rankings_are_prefixes_of_full_rankings(spark, vocabulary, monkeypatch):
    rows = [
        (7 * n - 900, corpora.generate_text(n % 200, n % 200 % 23, 150))
        for n in range(400)
    ]
    texts_df = prepare_texts(corpora.table(spark, rows))
    index = CorpusIndex(
        texts_df, TermStatistics.gather(texts_df), vocabulary, shard_bytes=2_000
    )
    seeds = np.arange(300)
    is_unused = np.arange(400) % 5 > 0
    prefixes = [
        ranking.tolist()
        for ranking in index.rankings(seeds, is_unused, depth=2, length=60)
    ]
    full_depth = [
        ranking.tolist() for ranking in index.rankings(seeds, is_unused, depth=400)
    ]

    monkeypatch.setattr(retrieval, "SHARDS_AT_ONCE", index.n_shards)
    expected = [
        ranking.tolist() for ranking in index.rankings(seeds, is_unused, depth=400)
    ]
    assert full_depth == expected and {*map(len, expected)} == {is_unused.sum()}
    assert prefixes == [
        ranking[: len(prefix)]
        for ranking, prefix in zip(expected, prefixes, strict=True)
    ]
    assert min(map(len, prefixes)) >= 2 and 40 < np.mean([*map(len, prefixes)]) < 90


@pytest.mark.parametrize("n_seeds", [1, 240, 256])
def test_score_bounds_prune_most_candidates_losslessly(
    spark, vocabulary, monkeypatch, n_seeds
):
    lengths = [400 if n % 10 == 0 else n % 40 for n in range(500)]
    rows = [
        (n, corpora.generate_text(n % 500, lengths[n % 500], 3000)) for n in range(600)
    ]
    texts_df = prepare_texts(corpora.table(spark, rows))
    index = CorpusIndex(
        texts_df, TermStatistics.gather(texts_df), vocabulary, shard_bytes=1 << 22
    )
    [(_, shard)] = retrieval._deserialize_shards(
        index._shards.toArrow(), retrieval._FIELDS
    )
    docs = np.arange(600)
    seeds = np.arange(n_seeds) * 10 % 600

    terms, weights = index.weigh(docs)
    term_masks = (np.isin(terms.values, terms[seed]) for seed in seeds)
    exact_scores = np.array(
        [np.bincount(terms.rows, weights * mask, len(docs)) for mask in term_masks]
    )
    top_docs = np.argsort(-exact_scores, kind="stable")[:, :5]
    top_scores = np.take_along_axis(exact_scores, top_docs, axis=1)

    original_scores = retrieval._QueryIndex._scores
    score_counts = []

    def spy_scores(*args):
        for block in original_scores(*args):
            score_counts.append(block[-1].size)
            yield block

    query_index = index._queries(seeds)
    monkeypatch.setattr(retrieval._QueryIndex, "_scores", spy_scores)
    monkeypatch.setattr(retrieval, "_SCORES_AT_ONCE", 100 * n_seeds)
    assert np.array_equal(query_index.best(shard, docs, 5), [top_docs, top_scores])
    cutoffs = np.column_stack([top_docs[:, -1], top_scores[:, -1]]).astype(np.int64)
    assert sorted(zip(*query_index.reaching(shard, docs, cutoffs))) == [
        (query, doc, exact_scores[query, doc])
        for query in range(n_seeds)
        for doc in sorted(top_docs[query])
    ]
    assert sum(score_counts) < 2 * exact_scores.size / 3
