"""Vocabulary statistics whose memory use and shuffle size do not grow with the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
    xxhash64,
)

from wordprior.functions.arrays import explode_literals
from wordprior.functions.text import distinct_words, words
from wordprior.operators.groups import sum_columns, with_totals
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import explode_features


def estimate_vocabulary_sizes(docs: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count ``n_lines`` and estimate ``n_distinct`` words per label and overall (null label).

    HyperLogLog sketches with 15 precision bits have a standard error of 0.6 percent. The overall
    sketch is the union of the per-class sketches, so the texts are scanned only once.
    """
    sketches = (
        docs.select("label", explode_features(words))
        .groupBy("label")
        .agg(
            count_if(col("word").isNull()).alias("n_lines"),
            hll_sketch_agg("word", precision_bits).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("per_label", explode_literals([True, False]))
        .groupBy(when(col("per_label"), col("label")).alias("label"))
        .agg(
            *sum_columns("n_lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def find_frequent_words(
    docs: DataFrame, percent: int = 5, n_buckets: int = 2**13
) -> DataFrame:
    """Return the words in at least ``percent`` of a class's lines, with their ``doc_freq``.

    The first pass counts words into ``n_buckets`` hash buckets per class. A bucket's count is an
    upper bound for each word in it, so the second pass only counts words in buckets that reach the
    threshold (Park, Chen and Yu, 1995). There are no false negatives, and the counts are exact.
    """
    word = col("word")
    bucket = when(word.isNotNull(), pmod(xxhash64(word), lit(n_buckets)))
    is_frequent = 100 * col("count") >= percent * col("n_docs")

    by_bucket = docs.select("label", explode_features()).groupBy(
        "label", bucket.alias("bucket")
    )
    n_docs = F.max(when(col("bucket").isNull(), col("count")))
    frequent_buckets = (
        with_totals(by_bucket.count(), ["label"], n_docs=n_docs)
        .filter(is_frequent)
        .drop("count")
    )
    return (
        docs.select("label", explode(distinct_words(col("text"))).alias("word"))
        .withColumn("bucket", bucket)
        .join(broadcast_if_small(frequent_buckets), ["label", "bucket"])
        .groupBy("label", "word", "n_docs")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "doc_freq")
    )
