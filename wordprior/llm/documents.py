"""Document deduplication and sanitization, and joins that avoid shuffling document text."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from wordprior.llm.tables import split_by_bloom_filter
from wordprior.operators.joins import (
    get_broadcast_budget,
    broadcast_if_small,
    total_bytes,
)
from wordprior.workspace import materialize_with_metrics, ensure_min_partitions

# Word separators: space, and the ASCII characters from tab through carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_log = logging.getLogger(__name__)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    The initial check for null or duplicate keys shuffles only the key column.
    """
    invalid_keys = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1))
    )
    n_dropped = invalid_keys.agg(F.sum("count") - count(key)).first()[0]
    if not n_dropped:
        return df
    _log.warning(
        "%d rows are left out because their %s is null or taken", n_dropped, key
    )

    duplicate_keys = broadcast_if_small(invalid_keys.select(key))
    keyed_df = df.filter(col(key).isNotNull()).select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col], to_json("row"))).alias("row")
    deduplicated_df = (
        keyed_df.join(duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    )
    return (
        keyed_df.join(duplicate_keys, key, "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def sanitize_text(text: Column) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return unique ``doc_id`` and sanitized ``text`` rows, partitioned to use all cores."""
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    return ensure_min_partitions(deduplicate_by_key(texts))


def attach(
    df: DataFrame, lookup_df: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` using an inner join or any type of left join.

    ``lookup_df`` is broadcast if it fits the broadcast budget. Otherwise, only the rows of ``df``
    that :func:`split_by_bloom_filter` reports as possible matches are shuffled.
    """
    lookup_df, [n_bytes] = materialize_with_metrics(lookup_df, total_bytes(lookup_df))
    if n_bytes <= get_broadcast_budget(df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)
    candidate_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    joined_df = candidate_df.join(lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    keyed_df = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
    return attach(keyed_df, excluded_df.select("doc_id"), "left_anti").select("row.*")
