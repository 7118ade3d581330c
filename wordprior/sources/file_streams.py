"""File-based Structured Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordprior.sources.text_files import write_lines
from wordprior.workspace import new_scratch_path


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files that land in the folder, with one ``value`` row per line."""
    return spark.readStream.options(**_build_reader_options(files_per_batch)).text(
        folder
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in the folder."""
    return (
        spark.readStream.schema(schema)
        .options(**_build_reader_options(files_per_batch))
        .parquet(folder)
    )


def replay_table(df: DataFrame, arrival_col: str, n_batches: int) -> DataFrame:
    """Replay a stored table as a stream to backfill a streaming job.

    Rows arrive in about ``n_batches`` or more micro-batches, roughly ordered by ``arrival_col``.
    Each micro-batch holds at most one input split per core, regardless of table size.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    schema = df.schema.toDDL()
    _partition_by_arrival(df, arrival_col, n_batches).write.parquet(folder)
    return read_parquet_stream(
        spark, folder, schema, _compute_files_per_batch(spark, folder, n_batches)
    )


def replay_lines(lines: DataFrame, arrival_col: str, n_batches: int) -> DataFrame:
    """Replay only the ``value`` column as a text file stream. See :func:`replay_table`."""
    spark = lines.sparkSession
    folder = new_scratch_path(spark, "replay")
    write_lines(_partition_by_arrival(lines, arrival_col, n_batches), folder)
    return read_text_stream(
        spark, folder, _compute_files_per_batch(spark, folder, n_batches)
    )


def _partition_by_arrival(df: DataFrame, arrival_col: str, n_batches: int) -> DataFrame:
    """Range-partition by ``arrival_col``, breaking ties with a row hash to avoid skew."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files = max(df.rdd.getNumPartitions(), n_batches * n_cores)
    return df.repartitionByRange(n_files, arrival_col, F.hash(*df.columns))


def _compute_files_per_batch(spark: SparkSession, folder: str, n_batches: int) -> int:
    n_files = len(
        spark.read.options(**_build_reader_options(None)).text(folder).inputFiles()
    )
    return max(1, min(-(-n_files // n_batches), spark.sparkContext.defaultParallelism))


def _build_reader_options(files_per_batch: int | None) -> dict[str, object]:
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"recursiveFileLookup": True, **rate_limit}
