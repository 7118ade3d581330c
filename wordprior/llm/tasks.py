"""Utilities for running Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordprior.llm.ragged import slice_by_budget
from wordprior.shipping import ship_package

# Keep chunks small: intermediate NumPy arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 19

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000

Columns = Sequence[np.ndarray | pa.Array | list]


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already set."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, str(_ARROW_BATCH_BYTES))
    ship_package(spark)


def iter_text_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about ``n_bytes`` each, without splitting any text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), n_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying :func:`iter_text_slices` to the ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], n_bytes):
            yield batch[row_slice]


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Parse a Spark DDL string into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, casting them to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's batches. It must yield each output batch as columns."""
    _configure_session(rows.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in work(batches))

    return rows.mapInArrow(process_partition, schema)


def map_text_chunks(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each chunk from :func:`iter_text_chunks`. It must return output columns."""
    return map_partitions(
        rows, lambda batches: map(work, iter_text_chunks(batches)), schema
    )


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each ``key`` group as a single batch. The caller must keep groups small."""
    _configure_session(rows.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(work(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    return rows.groupBy(key).applyInArrow(process_group, schema)


def sum_counts(
    texts: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Return a histogram of the bucket indices produced by ``bucket_fn`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(counts, bucket_fn(chunk["text"]), 1)
        buckets = np.flatnonzero(counts)
        yield buckets, counts[buckets]

    partial_counts = map_partitions(
        texts.select("text"), count_partition, "cell long, n long"
    )
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals
