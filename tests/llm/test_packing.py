import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import corpora
from wordprior.llm import packing, queries, retrieval
from wordprior.llm.packing import TermStatistics, assemble_sequences, pack_by_retrieval
from wordprior.llm.retrieval import CorpusIndex


def assert_valid_pieces(pieces, texts, encode, window) -> Counter:
    """Assert that each token is in exactly one piece and that sequences have no gaps.

    Return the length of each sequence, keyed by sequence id.
    """
    ids_by_doc = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in texts.items()
    }
    doc_offsets, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        checksum = zlib.crc32(piece.ids) if "ids" in piece else piece.ids_crc32
        assert checksum == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(seq_lengths.values()) <= window
    return seq_lengths


def assert_retrieval_order(pieces, texts) -> None:
    """Assert that each piece after a seed comes from its top BM25 match that has tokens left."""
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freq = Counter(term for doc_terms in term_freqs.values() for term in doc_terms)
    sizes = {
        doc_id: len(text) + TermStatistics.ROW_BYTES for doc_id, text in texts.items()
    }
    mean_size = sum(sizes.values()) / len(sizes)

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * sizes[doc] / mean_size)
        return math.fsum(
            math.log((len(texts) + 1) / (doc_freq[term] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in term_freqs[doc].items()
            if term in term_freqs[seed]
        )

    remaining_docs = set(texts)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert piece.doc_id == min(
                remaining_docs, key=lambda doc: (-bm25(seed, doc), doc)
            )
        if piece.start + piece.length == piece.doc_tokens:
            remaining_docs.remove(piece.doc_id)
    assert not remaining_docs


@pytest.mark.parametrize("n_candidates", [1 << 22, 1])
def test_seeds_retrieve_from_all_shards(
    spark, vocabulary, encode, monkeypatch, n_candidates
):
    monkeypatch.setattr(packing, "CANDIDATES_PER_PASS", n_candidates, raising=False)
    texts = {
        n: corpora.generate_text(min(n, 90), 10 + min(n, 90) % 17, 150)
        for n in range(120)
    }
    texts |= {-1: "", -2: corpora.generate_text("long", 200, 150)}
    docs_df = corpora.table(spark, [*texts.items()])
    pieces = pack_by_retrieval(
        docs_df, vocabulary, window=200, shard_bytes=8_000
    ).collect()
    assert_retrieval_order(pieces, texts)
    assert (
        sum(n < 200 for n in assert_valid_pieces(pieces, texts, encode, 200).values())
        <= 1
    )


def test_candidate_count_stays_near_budget_with_many_shards(
    spark, vocabulary, encode, monkeypatch
):
    original_rankings = CorpusIndex.rankings
    candidate_counts = []

    def spy_rankings(*args):
        rankings = list(original_rankings(*args))
        candidate_counts.append(sum(map(len, rankings)))
        return rankings

    monkeypatch.setattr(CorpusIndex, "rankings", spy_rankings)
    monkeypatch.setattr(packing, "CANDIDATES_PER_PASS", 1000)
    texts = {
        n: corpora.generate_text(min(n, 120), 10 + min(n, 120) % 17, 150)
        for n in range(150)
    }
    docs_df = corpora.table(spark, [*texts.items()])
    pieces = pack_by_retrieval(
        docs_df, vocabulary, window=300, shard_bytes=700
    ).collect()
    assert_retrieval_order(pieces, texts)
    assert (
        sum(n < 300 for n in assert_valid_pieces(pieces, texts, encode, 300).values())
        <= 1
    )
    assert 500 < candidate_counts[0] and max(candidate_counts) < 2000


def test_later_passes_skip_already_packed_documents(
    spark, vocabulary, encode, monkeypatch
):
    original_map_partitions = retrieval.map_partitions
    bytes_read = []

    def spy_map_partitions(df, *args):
        if "cells" in df.columns:
            bytes_read.append(df.selectExpr("sum(length(cells))").first()[0])
        return original_map_partitions(df, *args)

    monkeypatch.setattr(retrieval, "map_partitions", spy_map_partitions)
    monkeypatch.setattr(packing, "SEEDS_PER_PASS", 4)
    texts = {n: corpora.generate_text(n, 10 + n % 17, 150) for n in range(120)}
    docs_df = corpora.table(spark, [*texts.items()])
    pieces = pack_by_retrieval(
        docs_df, vocabulary, window=200, shard_bytes=4_000
    ).collect()
    assert_retrieval_order(pieces, texts)
    assert (
        sum(n < 200 for n in assert_valid_pieces(pieces, texts, encode, 200).values())
        <= 1
    )
    assert max(bytes_read[-3:]) < max(bytes_read) / 2


def test_pieces_are_written_incrementally(spark, vocabulary, encode, monkeypatch):
    monkeypatch.setattr(packing, "SEEDS_PER_PASS", 4)
    texts = {n: corpora.generate_text(n, 10 + n % 17, 150) for n in range(120)}
    docs_df = corpora.table(spark, [*texts.items()])
    expected = pack_by_retrieval(
        docs_df, vocabulary, window=200, shard_bytes=4_000
    ).collect()
    original_create_df = spark.createDataFrame
    batch_sizes = []

    def spy_create_df(rows, *args):
        batch_sizes.append(len(rows))
        return original_create_df(rows, *args)

    monkeypatch.setattr(spark, "createDataFrame", spy_create_df)
    monkeypatch.setattr(packing, "PIECES_PER_WRITE", 10, raising=False)
    pieces = pack_by_retrieval(
        docs_df, vocabulary, window=200, shard_bytes=4_000
    ).collect()
    assert_valid_pieces(pieces, texts, encode, 200)
    assert sorted(pieces) == sorted(expected)
    assert sum(batch_sizes) == len(pieces) and max(batch_sizes) < len(pieces) / 3


@pytest.mark.parametrize("budget", [1 << 26, 0])
def test_large_vocabulary_has_no_term_collisions(
    spark, vocabulary, broadcast_limit, budget
):
    broadcast_limit(budget)
    unique_words = {
        n: " ".join(f"d{n}w{word}" for word in range(2000)) for n in range(20)
    }
    texts = {
        n: f"{words} {corpora.generate_text(n, 5, 30)}"
        for n, words in unique_words.items()
    }
    docs_df = corpora.table(spark, [*texts.items()])
    pieces_df = pack_by_retrieval(
        docs_df, vocabulary, window=50_000, shard_bytes=100_000
    )
    assert_retrieval_order(pieces_df.collect(), texts)


def test_windows_are_filled_in_bm25_order(spark, vocabulary):
    texts = {
        n: corpora.generate_text(n, 10 + n % 17, n_distinct=150) for n in range(60)
    }
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freq = Counter(term for doc_terms in term_freqs.values() for term in doc_terms)
    sizes = {
        doc_id: len(text) + TermStatistics.ROW_BYTES for doc_id, text in texts.items()
    }

    def bm25(seed, doc):
        length_norm = 1.2 * (
            0.25 + 0.75 * sizes[doc] * len(sizes) / sum(sizes.values())
        )
        return sum(
            math.log(1 + (60 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (term_freqs[doc][term] * 2.2 / (term_freqs[doc][term] + length_norm))
            for term in term_freqs[seed]
        )

    pieces_df = pack_by_retrieval(
        corpora.table(spark, [*texts.items()]), vocabulary, window=300
    )
    remaining_docs = set(texts)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert piece.doc_id == min(
                remaining_docs, key=lambda doc: (-bm25(seed, doc), doc)
            )
        remaining_docs.discard(piece.doc_id)
    assert not remaining_docs


def test_edge_cases_with_many_duplicates_across_shards(spark, vocabulary, encode):
    rows = corpora.edge_case_rows() + [
        (100 + n, corpora.generate_text("copy", 100)) for n in range(400)
    ]
    docs_df = corpora.table(spark, rows)
    pieces_df = pack_by_retrieval(docs_df, vocabulary, window=512, shard_bytes=40_000)
    pieces = pieces_df.collect()
    seq_lengths = assert_valid_pieces(
        pieces, corpora.expected_texts_by_id(rows), encode, 512
    )
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert max(docs_per_shard.values()) < 100
    assert sum(length < 512 for length in seq_lengths.values()) <= len(docs_per_shard)

    rerun_df = pack_by_retrieval(
        docs_df.repartition(5), vocabulary, window=512, shard_bytes=40_000
    )
    assert sorted(rerun_df.collect()) == sorted(pieces)

    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected[piece.sequence_id] += piece.ids
    assert sorted(
        map(tuple, assemble_sequences(pieces_df, 512, pad_id=7).collect())
    ) == [
        (seq_id, seq_lengths[seq_id], ids + b"\7\0\0\0" * (512 - seq_lengths[seq_id]))
        for seq_id, ids in sorted(expected.items())
    ]


def test_empty_table_and_empty_documents(spark, vocabulary, encode):
    assert pack_by_retrieval(corpora.table(spark, []), vocabulary).collect() == []
    pieces = pack_by_retrieval(
        corpora.table(spark, [(1, None), (2, "")]), vocabulary
    ).collect()
    assert list(assert_valid_pieces(pieces, {1: "", 2: ""}, encode, 4096).values()) == [
        2
    ]


def test_report_covers_corpus_with_minimal_padding(
    spark, warehouse, warehouse_texts, encode
):
    pieces = queries.retrieval_packing(spark, warehouse).collect()
    seq_lengths = assert_valid_pieces(pieces, warehouse_texts, encode, 4096)
    assert seq_lengths.total() / (4096 * len(seq_lengths)) > 0.99
