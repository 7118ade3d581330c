"""Utilities for merging half-open spans and removing them from texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, struct

from wordprior.llm.documents import attach
from wordprior.llm.ragged import lengths_to_offsets
from wordprior.llm.tasks import Columns, map_partitions

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start int, end int>>"


def gather_spans(spans: DataFrame, key: str) -> DataFrame:
    """Group ``start``/``end`` rows by ``key`` into a sorted array of merged ``spans``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch[key], list(map(merge_spans, iter_struct_tuples(batch["spans"])))

    grouped = spans.groupBy(key).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    key_type = spans.schema[key].dataType.simpleString()
    return map_partitions(
        grouped, merge_partition, f"{key} {key_type}, spans {SPANS_TYPE}"
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join the merged ``spans`` to the texts on ``doc_id``, defaulting to an empty array."""
    return attach(texts, gather_spans(spans, "doc_id"), "left").withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def iter_struct_tuples(column: pa.Array) -> Iterator[list[tuple]]:
    """Yield each row of an array-of-structs column as a list of tuples."""
    items = list(
        zip(*(field.to_numpy().tolist() for field in column.flatten().flatten()))
    )
    offsets = lengths_to_offsets(column.value_lengths().to_numpy()).tolist()
    return (items[start:end] for start, end in zip(offsets, offsets[1:]))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def cut_out(data: bytes, merged: list[Span]) -> bytes:
    """Return ``data`` with the merged spans removed."""
    bounds = [0, *(bound for span in merged for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
