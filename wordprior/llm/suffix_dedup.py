"""Exact substring deduplication using suffix arrays over prefix-free parses.

Suffixes are partitioned into shards by the anchor of their first ``length`` bytes (see
:mod:`wordprior.llm.anchors`) and sorted per shard, so suffixes sharing that prefix are adjacent just
as they would be in a global sort. Consecutive suffixes are shuffled as one excerpt, and identical
excerpts are aggregated into one row with a count. Excerpts with the same anchor are near-duplicates,
which :mod:`wordprior.llm.prefix_free` sorts efficiently.

A skewed anchor, whose distinct excerpts exceed the shard size, is split recursively using longer
anchors, up to the whole string if needed. This keeps shards small however repetitive the corpus is.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, pmod, size, xxhash64
from xxhash import xxh3_128_digest

from wordprior.llm.anchors import with_shared_runs
from wordprior.llm.documents import prepare_texts
from wordprior.llm.prefix_free import PrefixFreeParse
from wordprior.llm.ragged import RaggedArray
from wordprior.llm.spans import (
    SPANS_TYPE,
    cut_out,
    gather_spans,
    iter_struct_tuples,
    with_spans,
)
from wordprior.llm.tables import join_salted, scratch_table
from wordprior.llm.tasks import Columns, map_groups, map_text_chunks
from wordprior.operators.joins import broadcast_within_budget, total_bytes
from wordprior.workspace import materialize

_REFINEMENT_FACTOR = 20
_COMPARED_BYTES = 1 << 20


def dedup_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are treated as UTF-8 bytes. All occurrences are removed, including those that overlap or
    are in the same document. Matches are found in the original input and never cross document
    boundaries. The result does not depend on ``shard_bytes``. Null texts are treated as empty; see
    :mod:`wordprior.llm` for how other irregular rows are handled.

    Returns ``doc_id``, the ``kept`` bytes (removal may split a multi-byte character), the original
    size ``n_bytes``, ``n_removed`` and the merged ``spans`` that were removed.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = prepare_texts(docs)
    repeated_spans = _find_repeated_spans(
        texts, "doc_id", length, length - length // 4, shard_bytes
    )
    return map_text_chunks(
        with_spans(texts, repeated_spans),
        _remove_bytes,
        f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}",
    )


def _find_repeated_spans(
    texts: DataFrame, key: str, length: int, anchor_window: int, shard_bytes: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans covering all repeated substrings."""
    candidates = with_shared_runs(
        texts, key, RaggedArray.of_bytes, length, anchor_window, F.sum("n_places") > 1
    )
    key_type = texts.schema[key].dataType.simpleString()
    schema = f"source {key_type}, origin int, anchor long, excerpt binary, size int, text binary"
    excerpts = scratch_table(
        map_text_chunks(
            candidates, partial(_extract_excerpts, key=key, length=length), schema
        ),
        "excerpts",
    )
    anchor_sizes = materialize(
        excerpts.select("anchor", "excerpt", "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("size"))
    )
    is_skewed = (col("size") > shard_bytes) & lit(anchor_window > 1)
    skewed_anchors = anchor_sizes.filter(is_skewed).select("anchor")
    n_bytes = anchor_sizes.filter(~is_skewed).agg(F.sum("size")).first()[0] or 0
    skewed_anchor_bytes = skewed_anchors.agg(total_bytes(skewed_anchors)).first()[0]

    def deduplicate_excerpts(how: str) -> DataFrame:
        filtered = excerpts.join(
            broadcast_within_budget(skewed_anchors, skewed_anchor_bytes), "anchor", how
        )
        return filtered.groupBy("anchor", "excerpt", "text").agg(
            count("*").alias("n_rows")
        )

    shard = pmod(xxhash64("anchor"), lit(n_bytes // shard_bytes + 1))
    repeats = map_groups(
        deduplicate_excerpts("left_anti").withColumn("shard", shard),
        "shard",
        partial(_find_shard_repeats, length=length),
        f"excerpt binary, n_rows long, spans {SPANS_TYPE}",
    )
    if skewed_anchor_bytes:
        skewed_excerpts = scratch_table(
            deduplicate_excerpts("left_semi").drop("anchor"), "crowd"
        )
        refined_spans = _find_repeated_spans(
            skewed_excerpts,
            "excerpt",
            length,
            max(anchor_window // _REFINEMENT_FACTOR, 1),
            shard_bytes,
        )
        duplicate_spans = skewed_excerpts.filter(col("n_rows") > 1).select(
            "excerpt", lit(0), F.length("text")
        )
        spans = gather_spans(refined_spans.union(duplicate_spans), "excerpt")
        repeats = repeats.unionByName(
            skewed_excerpts.drop("text").join(spans, "excerpt")
        )

    occurrences = excerpts.select("source", "origin", "excerpt")
    return (
        join_salted(occurrences, repeats.filter(size("spans") > 0), "excerpt")
        .select("source", "origin", inline("spans"))
        .select(
            col("source").alias(key),
            *((col("origin") + col(bound)).alias(bound) for bound in ("start", "end")),
        )
    )


def _extract_excerpts(chunk: pa.RecordBatch, key: str, length: int) -> Columns:
    """Extract one excerpt per run of suffixes, covering the first ``length`` bytes of each."""
    contents = [
        text[start : start + n_suffixes + length - 1]
        for text, runs in zip(
            chunk["text"].cast(pa.binary()).to_pylist(),
            iter_struct_tuples(chunk["runs"]),
        )
        for start, n_suffixes, _ in runs
    ]
    runs = chunk["runs"].flatten()
    return (
        chunk[key].take(
            np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        ),
        runs.field("start"),
        runs.field("anchor"),
        list(map(xxh3_128_digest, contents)),
        list(map(len, contents)),
        contents,
    )


def _find_shard_repeats(shard: pa.RecordBatch, length: int) -> Columns:
    """Find each excerpt's repeated spans by comparing ``length`` bytes of adjacent sorted suffixes."""
    texts = RaggedArray.of_bytes(shard["text"])
    suffixes = texts.windows(length)
    order = PrefixFreeParse.of(texts).sort_suffixes(suffixes.values)

    is_repeated = np.repeat(shard["n_rows"].to_numpy() > 1, suffixes.lengths)
    pairs = np.flatnonzero(~(is_repeated[order[1:]] & is_repeated[order[:-1]]))
    prefixes = sliding_window_view(texts.values, length)
    for batch in np.array_split(pairs, len(pairs) * length // _COMPARED_BYTES + 1):
        left, right = order[batch], order[batch + 1]
        is_equal = (
            prefixes[suffixes.values[left]] == prefixes[suffixes.values[right]]
        ).all(axis=1)
        is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True

    continues_run = np.concatenate(
        [[False], is_repeated[1:] & is_repeated[:-1], [False]]
    )
    continues_run[suffixes.offsets] = False
    run_starts = np.flatnonzero(is_repeated & ~continues_run[:-1])
    run_ends = np.flatnonzero(is_repeated & ~continues_run[1:])
    rows = np.searchsorted(suffixes.offsets, run_starts, "right") - 1
    bounds = [
        run_starts - suffixes.offsets[rows],
        run_ends - suffixes.offsets[rows] + length,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return shard["excerpt"], shard["n_rows"], pa.ListArray.from_arrays(offsets, spans)


def _remove_bytes(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    removed_spans = list(iter_struct_tuples(chunk["spans"]))
    deduped_texts = list(map(cut_out, texts, removed_spans))
    n_removed = [
        len(text) - len(deduped) for text, deduped in zip(texts, deduped_texts)
    ]
    return (
        chunk["doc_id"],
        deduped_texts,
        list(map(len, texts)),
        n_removed,
        removed_spans,
    )
