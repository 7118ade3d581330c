"""Scratch tables on shared storage and utilities for large joins. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from wordprior.operators.joins import get_broadcast_budget
from wordprior.workspace import materialize, new_scratch_path

HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000
MAX_SALTS = 4_096

_BITMAP_ROW_BYTES = 32
_BITMAP_ROW_BITS = 64


def scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet on shared storage and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    options = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``, without a shuffle.

    The keys of the materialized ``table`` are broadcast as a blocked Bloom filter capped at the
    broadcast budget. A higher load factor only adds false positives. If the filter would be
    saturated, it is skipped and all rows are returned as possible matches.
    """
    n_keys = table.count()
    n_blocks = min(n_keys, get_broadcast_budget(rows.sparkSession) // _BITMAP_ROW_BYTES)
    if n_blocks * _BITMAP_ROW_BITS <= 2 * n_keys:
        return rows, rows.limit(0)

    key_hash = xxhash64(col(key).cast(table.schema[key].dataType))
    block = pmod(shiftright(key_hash, 12), lit(n_blocks)).alias("filter_block")
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), bit_hash.bitwiseAND(63).cast("int")
        )
        for bit_hash in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bitmap = materialize(table.groupBy(block).agg(bit_or(mask).alias("filter_bits")))
    probed = rows.select("*", block).join(broadcast(bitmap), "filter_block", "left")
    may_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)


def join_salted(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys to mitigate skew.

    ``table`` must have one row per ``key``, with the number of matching rows in ``n_rows``. Rows
    with a hot key are spread across tasks, and the key's table row is replicated for each salt.
    Only the hot keys are broadcast, at most :data:`MAX_HOT_KEYS`, so a key excluded by that limit
    accounts for at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    table = materialize(table)
    n_salts = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys = broadcast(
        table.filter(col("n_rows") > HOT_KEY_ROWS)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, n_salts.alias("n_salts"))
    )
    salt_count = coalesce("n_salts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", pmod(F.hash(*rows.columns), salt_count)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    joined = salted.drop("n_salts").join(
        replicated.drop("n_salts", "n_rows"), [key, "salt"], how
    )
    return joined.drop("salt")
