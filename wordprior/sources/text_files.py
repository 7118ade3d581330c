"""Read and write corpora as UTF-8 text files with one document per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from wordprior.operators.corpus import parse_lines
from wordprior.workspace import ensure_min_partitions

Paths = str | Sequence[str]

_BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_TASK = 2**33
_MAX_TASKS = 2**31 - 1


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a file, folder, glob pattern or list of these, with one ``value`` row per line.

    Files may be compressed and may use LF, CR or CRLF line endings.
    """
    return ensure_min_partitions(
        spark.read.text(paths if isinstance(paths, str) else list(paths))
    )


def read_corpus(spark: SparkSession, paths: Paths, strict: bool = True) -> DataFrame:
    """Read documents from ``id:label,body`` files, skipping malformed lines unless ``strict``."""
    return parse_lines(read_lines(spark, paths), strict)


def write_lines(
    lines: DataFrame, folder: str, line_end: str = "\n", compression: str = "none"
) -> None:
    """Write ``value`` to a new folder so that it round-trips exactly through :func:`read_lines`."""
    # Readers strip a byte order mark (BOM) at the start of a file, so a first line that begins
    # with that character needs an extra BOM. Each task writes one file. The coalesce merges no
    # partitions; it forces Spark to assign row IDs inside the tasks, even for in-memory data.
    value = col("value")
    is_first_row = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    with_bom = concat(lit(_BYTE_ORDER_MARK), value)
    escaped = when(
        is_first_row & value.startswith(_BYTE_ORDER_MARK), with_bom
    ).otherwise(value)
    writer = lines.coalesce(_MAX_TASKS).select(escaped.alias("value")).write
    writer.option("maxRecordsPerFile", 0).text(
        folder, compression=compression, lineSep=line_end
    )
