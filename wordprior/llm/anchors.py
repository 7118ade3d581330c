"""Find candidate duplicate spans of text using sliding-window minimizers.

A window's anchor (minimizer) is the smallest hash of the k-mers inside it. Equal windows have equal
anchors, and adjacent windows usually share an anchor, so one row represents a whole run of windows.
A window whose anchor occurs nowhere else is unique and needs no further comparison.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from wordprior.llm.documents import attach
from wordprior.llm.hashing import rolling_hashes
from wordprior.llm.ragged import RaggedArray, run_start_mask
from wordprior.llm.tables import join_salted, scratch_table
from wordprior.llm.tasks import Columns, map_text_chunks

_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_RUN_LENGTH = 1024
_RUN_FIELDS = "start", "n_windows", "anchor"


def with_shared_runs(
    texts: DataFrame,
    key: str,
    to_symbols: Callable[[pa.Array], RaggedArray],
    window_size: int,
    n_kmers: int,
    is_shared: Column,
) -> DataFrame:
    """Return the texts that have windows with a shared anchor, adding an array of those ``runs``.

    A run is a struct of ``start``, ``n_windows`` and ``anchor``, and the array is sorted.
    ``is_shared`` is an aggregate over an anchor's runs, with the columns ``key`` and ``n_places``.
    """

    def find_runs(chunk: pa.RecordBatch) -> Columns:
        rows, *columns = compute_anchor_runs(
            to_symbols(chunk["text"]), window_size, n_kmers
        )
        return chunk[key].take(rows), *columns

    key_type = texts.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, start int, n_windows int, anchor long, n_places int"
    runs = scratch_table(map_text_chunks(texts, find_runs, schema), "anchors")
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(count("*").alias("n_rows"), is_shared.alias("is_shared"))
        .filter("is_shared")
        .drop("is_shared")
    )
    runs_per_text = (
        join_salted(runs.drop("n_places"), shared_anchors, "anchor")
        .groupBy(key)
        .agg(sort_array(collect_list(struct(*_RUN_FIELDS))).alias("runs"))
    )
    # Three numeric arrays take a third of the space of one array of structs.
    run_arrays = runs_per_text.select(
        key, *(col("runs")[name].alias(name) for name in _RUN_FIELDS)
    )
    return (
        attach(texts, run_arrays, "inner", key)
        .withColumn("runs", arrays_zip(*_RUN_FIELDS))
        .drop(*_RUN_FIELDS)
    )


def compute_anchor_runs(
    symbols: RaggedArray, window_size: int, n_kmers: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows into runs by anchor, chosen from the ``n_kmers`` in each window.

    Returns each run's row index, first window, number of windows, anchor, and the number of
    positions at which that anchor was selected, which exceeds one only in periodic text.
    """
    hashes = rolling_hashes(symbols.values, window_size - n_kmers + 1)
    # Pack the position into the low bits so ties go to the leftmost k-mer in every copy of a window.
    minimizers = _sliding_min(
        hashes & ~_LOW_BITS_MASK | np.arange(len(hashes), dtype=np.uint64), n_kmers
    )

    row_starts = symbols.offsets[:-1]
    row_ends = row_starts + np.maximum(symbols.lengths - window_size + 1, 0)
    boundaries = np.unique(
        np.concatenate(
            [
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                row_starts,
                row_ends,
            ]
        )
    )
    rows = np.searchsorted(row_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < row_ends[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    lengths = np.diff(boundaries)[in_bounds]

    anchors = hashes[minimizers[starts] & _LOW_BITS_MASK].view(np.int64)
    starts = starts - row_starts[rows]
    run_offsets = np.flatnonzero(
        run_start_mask(rows, anchors, starts // _MAX_RUN_LENGTH)
    )
    n_positions = np.diff(run_offsets, append=len(rows))
    return (
        rows[run_offsets],
        starts[run_offsets],
        np.add.reduceat(lengths, run_offsets),
        anchors[run_offsets],
        n_positions,
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
