from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from wordprior.llm import queries
from wordprior.llm.anchors import compute_anchor_runs
from wordprior.llm.prefix_free import PrefixFreeParse
from wordprior.llm.ragged import RaggedArray
from wordprior.llm.suffix_dedup import dedup_bytes

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"abab", b"a" * 9, b"a longer phrase"]
)
TEXTS = st.lists(
    st.lists(BYTE_FRAGMENTS, max_size=25).map(b"".join), min_size=1, max_size=6
)


def collect_results(df) -> dict:
    return {
        row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), row.kept)
        for row in df.collect()
    }


@settings(deadline=None, max_examples=300, database=None)
@given(TEXTS, st.integers(1, 4), st.integers(1, 5))
def test_prefix_free_parse_sorts_all_suffixes(texts, trigger_bytes, modulus):
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    parse = PrefixFreeParse.of(
        RaggedArray.of_bytes(pa.array(texts)), trigger_bytes, modulus
    )
    order = parse.sort_suffixes(np.arange(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary():
    texts = [
        corpora.apply_random_edits(corpora.generate_text(0, 500), n, 1)
        for n in range(50)
    ]
    corpus = RaggedArray.of_bytes(pa.array(texts))
    assert len(PrefixFreeParse.of(corpus).dictionary.values) < len(corpus.values) / 10


@settings(deadline=None, max_examples=300, database=None)
@given(TEXTS, st.integers(1, 8))
def test_duplicate_windows_share_an_anchor_with_multiple_occurrences(texts, reach):
    anchors_by_window = defaultdict(list)
    occurrence_counts = defaultdict(int)
    positions = []
    runs = compute_anchor_runs(RaggedArray.of_bytes(pa.array(texts)), 8, reach)
    for row, start, n_windows, anchor, n_occurrences in zip(*runs):
        occurrence_counts[anchor] += n_occurrences
        for offset in range(start, start + n_windows):
            anchors_by_window[texts[row][offset : offset + 8]].append(anchor)
            positions.append((row, offset))
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 7)
    ]
    for anchors in anchors_by_window.values():
        assert len(set(anchors)) == 1 and (
            len(anchors) == 1 or occurrence_counts[anchors[0]] > 1
        )


def test_edge_case_rows_overlaps_and_duplicates_at_length_threshold(spark):
    at_threshold, too_short, self_repeat = (
        corpora.generate_text(n, 200)[:size] for n, size in enumerate((400, 399, 450))
    )
    rows = corpora.edge_case_rows() + [
        (20, f"<{at_threshold}>"),
        (21, f"[{at_threshold}]({too_short})"),
        (22, f"={too_short}={self_repeat}+{self_repeat}"),
        (23, "é" * 200),
        (24, "ü" * 201),
        (25, at_threshold[:200]),
        (26, at_threshold[200:]),
    ]
    results = collect_results(dedup_bytes(corpora.table(spark, rows)))
    assert results == brute_force.dedup_bytes(corpora.expected_texts_by_id(rows))
    assert results[20] == (402, 400, 1, b"<>")
    assert [results[doc_id][1:3] for doc_id in (22, 23, 24)] == [
        (900, 2),
        (0, 0),
        (402, 1),
    ]


def test_skewed_anchors_are_split_to_fit_shard_size(spark, as_if_large):
    shared_text = corpora.generate_text("hot", 20)
    texts = {
        n: f"{corpora.generate_text(n, 9, 3)} {shared_text} {corpora.generate_text(-n, 9, 3)}"
        for n in range(80)
    }
    deduped_df = dedup_bytes(
        corpora.table(spark, [*texts.items()]), length=60, shard_bytes=300
    )
    assert collect_results(deduped_df) == brute_force.dedup_bytes(texts, 60)


def test_empty_table(spark):
    assert collect_results(dedup_bytes(corpora.table(spark, []))) == {}


def test_report_matches_brute_force(spark, warehouse, warehouse_texts):
    assert sorted(map(tuple, queries.suffix_dedup(spark, warehouse).collect())) == [
        (doc_id, *counts, sha256(retained_bytes).hexdigest())
        for doc_id, (*counts, retained_bytes) in brute_force.dedup_bytes(
            warehouse_texts
        ).items()
    ]
