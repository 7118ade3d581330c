"""Join helpers that broadcast data if its measured size fits a budget, and shuffle otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, floor, greatest, lit, log2
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from wordprior.workspace import materialize_with_metrics

BROADCAST_BUDGET_KEY = "spark.wordprior.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIELD_BYTES = 8
_HEADER_BYTES = 16


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BUDGET_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _size_in_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _size_in_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_sql = f"array_size({value_sql}) * {_FIELD_BYTES}"
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({value_sql}, 0L, (n, item) -> n + {_size_in_bytes_sql('item', data_type.elementType)})"
    else:
        return str(_FIELD_BYTES)
    return f"coalesce({size_sql}, 0) + {_HEADER_BYTES}"


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the uncompressed in-memory size of ``df``."""
    field_sizes_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum({_HEADER_BYTES}L + {field_sizes_sql}), 0)")


def broadcast_within_budget(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` fits the budget; otherwise leave ``df`` to be shuffled."""
    return broadcast(df) if n_bytes <= get_broadcast_budget(df.sparkSession) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and measure its size, then apply :func:`broadcast_within_budget`."""
    materialized_df, [n_bytes] = materialize_with_metrics(df, total_bytes(df))
    return broadcast_within_budget(materialized_df, n_bytes)


@dataclass(frozen=True)
class SkewedLookup:
    """A lookup table of any size for joins on heavily skewed keys, such as words.

    The most frequent keys that fit the broadcast budget form the ``head``. Rows that match it,
    including those with hot keys, are never shuffled. The remaining rows are shuffle-joined with
    the ``tail``, where adaptive query execution handles any residual skew. A table that fits the
    budget has no tail.
    """

    keys: tuple[str, ...]
    head: DataFrame
    tail: DataFrame | None

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> SkewedLookup:
        """Split a table with unique ``keys`` and a ``frequency`` column into head and tail."""
        # Four log-scale buckets per doubling give at most 253 buckets for 64-bit frequencies.
        bucket = floor(4 * log2(greatest("frequency", lit(1))))
        size_agg = total_bytes(df.drop("frequency"))
        remaining_budget = get_broadcast_budget(df.sparkSession)
        bucketed_df, [table_bytes] = materialize_with_metrics(
            df.withColumn("band", bucket).drop("frequency"), size_agg
        )
        bucket_sizes = (
            bucketed_df.groupBy("band").agg(size_agg).collect()
            if table_bytes > remaining_budget
            else []
        )
        for bucket_id, n_bytes in sorted(bucket_sizes, reverse=True):
            remaining_budget -= n_bytes
            if remaining_budget < 0:
                is_frequent = col("band") > bucket_id
                head, tail = (
                    bucketed_df.filter(condition).drop("band")
                    for condition in (is_frequent, ~is_frequent)
                )
                return cls(tuple(keys), head, tail)
        return cls(tuple(keys), bucketed_df.drop("band"), None)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with the lookup table on ``keys``. Supports inner and left joins."""
        keys = list(self.keys)
        head = broadcast(self.head)
        if self.tail is None:
            return df.join(head, keys, how)
        tail_joined_df = self.not_in_head(df).join(self.tail, keys, how)
        return df.join(head, keys).unionByName(tail_joined_df)

    def not_in_head(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``head``, without a shuffle."""
        return df.join(broadcast(self.head), list(self.keys), "left_anti")

    def not_in_tail(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``tail``."""
        return (
            df
            if self.tail is None
            else df.join(self.tail, list(self.keys), "left_anti")
        )
