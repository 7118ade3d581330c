"""Scratch storage, checkpointing and execution helpers shared by all jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Estimated per-row overhead in bytes, excluding the text. Used to size partitions.
_ROW_BYTES = 32

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. On a cluster, a temporary folder would be
    invisible to other machines and lost with its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wordprior-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame,
    *aggregates: Column,
    keep: Callable[[DataFrame], Result] = materialize,
) -> tuple[Result, list]:
    """Materialize ``rows`` using ``keep`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_names = [f"measure_{i}" for i in range(len(aggregates))]
    metric_exprs = (
        aggregate.alias(name) for aggregate, name in zip(aggregates, metric_names)
    )
    materialized = keep(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized, [metrics[name] for name in metric_names]


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Truncate an iterative job's lineage by writing to a scratch table and reading it back.

    A checkpoint would retain Spark's size estimate, which compounds with each iteration's joins.
    """
    return store(rows, new_scratch_path(rows.sparkSession, "state"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer; otherwise return it as is."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def repartition_by_size(
    docs: DataFrame, max_partition_bytes: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` across all cores, with up to about ``max_partition_bytes`` per task."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    total_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    return docs.repartition(
        n_cores * (total_bytes // (n_cores * max_partition_bytes) + 1), *keys
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
