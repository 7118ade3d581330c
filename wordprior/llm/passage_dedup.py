"""Deduplicates passages across documents by compacting a word-level De Bruijn graph.

Each sequence of ``window`` consecutive words is an edge from its prefix node (all but the last
word) to its suffix node (all but the first), and a document is a walk. The steps are:

1. Extract candidate regions, whose edges may also occur in another document (see
   :mod:`wordprior.llm.anchors`).
2. Group visits by node. A node is a junction if walks end there, or enter or leave it by
   different edges.
3. Join the junctions back to the walks. The segment between two junctions is a maximal
   nonbranching path, which every walk traverses either fully or not at all, so one row replaces
   all its edges. This takes a single join regardless of path length.
4. Read each path's words from the source text. An occurrence is removed only if its SHA-256 digest
   matches that of the same path in a document with a smaller id.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, count, sort_array

from wordprior.llm.anchors import with_shared_runs
from wordprior.llm.documents import prepare_texts
from wordprior.llm.hashing import Words, mix64, rolling_hashes
from wordprior.llm.ragged import RaggedArray
from wordprior.llm.spans import (
    SPANS_TYPE,
    cut_out,
    merge_spans,
    iter_struct_tuples,
    with_spans,
)
from wordprior.llm.tables import join_salted, scratch_table, split_by_bloom_filter
from wordprior.llm.tasks import Columns, map_text_chunks
from wordprior.operators.joins import SkewedLookup

_WALK_END_MARKER = 0


def dedup_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the
    original input, and repeats within a single document are ignored. A null or empty text has no
    words; see :mod:`wordprior.llm` for how other irregular rows are handled.

    Returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words`` before
    deduplication, ``n_removed`` and the removed ``spans`` as word positions.
    """
    if window < 2:
        raise ValueError("an edge has at least two words")
    texts = prepare_texts(docs)
    in_multiple_docs = F.min("doc_id") < F.max("doc_id")
    candidates = with_shared_runs(
        texts, "doc_id", _hash_words, window, window - window // 3, in_multiple_docs
    )
    regions = scratch_table(
        map_text_chunks(
            candidates,
            partial(_extract_candidate_regions, k=window),
            "doc_id long, origin int, text binary",
        ),
        "regions",
    )
    paths = scratch_table(_compact_paths(regions, window), "paths")
    path_owners = (
        paths.groupBy("path")
        .agg(F.min("doc_id").alias("owner"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    duplicates = join_salted(paths, path_owners, "path").filter(
        col("doc_id") > col("owner")
    )
    return map_text_chunks(
        with_spans(texts, duplicates),
        _remove_words,
        f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}",
    )


def _compact_paths(regions: DataFrame, k: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` per occurrence of a maximal nonbranching ``path``."""
    visits = map_text_chunks(
        regions,
        partial(_extract_node_visits, k=k),
        "node long, edges long, doc_id long, origin int, at int",
    )
    branching_nodes = (
        visits.groupBy("node")
        .agg(
            (F.min("edges") < F.max("edges")).alias("branches"),
            count("*").alias("frequency"),
        )
        .filter("branches")
        .drop("branches")
    )
    junctions = SkewedLookup.build(branching_nodes, ["node"])
    interior_visits = visits.filter(col("edges") != _WALK_END_MARKER).drop("edges")
    if junctions.tail is not None:
        interior_visits, _ = split_by_bloom_filter(
            interior_visits, junctions.head.union(junctions.tail), "node"
        )
        interior_visits = scratch_table(interior_visits, "visits")
    split_points = (
        junctions.join(interior_visits)
        .groupBy("doc_id", "origin")
        .agg(sort_array(collect_list("at")).alias("cuts"))
    )
    walks = regions.join(split_points, ["doc_id", "origin"], "left").withColumn(
        "cuts", coalesce("cuts", array().cast("array<int>"))
    )
    return map_text_chunks(
        walks,
        partial(_split_into_paths, k=k),
        "path binary, doc_id long, start int, end int",
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    return Words.verbatim(texts).hashes()


def _extract_candidate_regions(chunk: pa.RecordBatch, k: int) -> Columns:
    """Return each candidate region's starting word position (``origin``) and space-joined words."""
    rows, origins, texts = [], [], []
    for row, (text, runs) in enumerate(
        zip(chunk["text"].cast(pa.binary()), iter_struct_tuples(chunk["runs"]))
    ):
        words = text.as_py().split()
        for region_start, region_end in merge_spans(
            (start, start + n_edges) for start, n_edges, _ in runs
        ):
            rows.append(row)
            origins.append(region_start)
            texts.append(b" ".join(words[region_start : region_end + k - 1]))
    return chunk["doc_id"].take(rows), origins, texts


def _extract_node_visits(chunk: pa.RecordBatch, k: int) -> Columns:
    """Emit one row per node visit in each region, with a hash of its incoming and outgoing edges."""
    word_hashes = _hash_words(chunk["text"])
    nodes = word_hashes.windows(k - 1)
    positions, rows = nodes.values, nodes.rows
    edge_hashes = mix64(word_hashes.values[positions - 1]) + word_hashes.values.take(
        positions + k - 1, mode="clip"
    ) | np.uint64(1)
    edge_hashes[nodes.offsets[:-1]] = edge_hashes[nodes.offsets[1:] - 1] = (
        _WALK_END_MARKER
    )
    return (
        rolling_hashes(word_hashes.values, k - 1)[positions].view(np.int64),
        edge_hashes.view(np.int64),
        chunk["doc_id"].take(rows),
        chunk["origin"].take(rows),
        positions - word_hashes.offsets[rows],
    )


def _split_into_paths(chunk: pa.RecordBatch, k: int) -> Columns:
    """Split each walk at its junctions and key each path by the SHA-256 digest of its words."""
    words = Words.verbatim(chunk["text"])
    split_points = RaggedArray.of_lists(chunk["cuts"])
    first_words = words.offsets[:-1]
    last_nodes = words.offsets[1:] - (k - 1)
    junctions = split_points.values + first_words[split_points.rows]
    starts = np.insert(junctions, split_points.offsets[:-1], first_words)
    ends = np.insert(junctions, split_points.offsets[1:], last_nodes) + k - 1
    rows = np.repeat(np.arange(len(split_points)), split_points.lengths + 1)

    text_buffer = words.texts.values.data
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    position_shift = (chunk["origin"].to_numpy() - first_words)[rows]
    digests = [sha256(text_buffer[start:end]).digest() for start, end in byte_ranges]
    return (
        digests,
        chunk["doc_id"].take(rows),
        starts + position_shift,
        ends + position_shift,
    )


def _remove_words(chunk: pa.RecordBatch) -> Columns:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    words = Words.verbatim(chunk["text"])
    removed_spans = list(iter_struct_tuples(chunk["spans"]))
    deduped_texts = []
    for row, spans in enumerate(removed_spans):
        text = words.texts[row].tobytes()
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        byte_offsets = np.append(word_starts - words.texts.offsets[row], len(text))
        deduped_texts.append(
            cut_out(
                text, [(byte_offsets[start], byte_offsets[end]) for start, end in spans]
            )
        )
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    return (
        chunk["doc_id"],
        deduped_texts,
        np.diff(words.offsets),
        n_removed,
        removed_spans,
    )
