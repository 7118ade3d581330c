"""Detect recurring out-of-vocabulary words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wordprior.functions.text import distinct_words
from wordprior.operators.groups import sum_columns, top_n_per_group
from wordprior.operators.joins import SkewedLookup
from wordprior.sources.models import load_model
from wordprior.sources.versions import Changes, Table, Version
from wordprior.streaming.sink import start_append_stream
from wordprior.workspace import materialize

MIN_DOCS_TO_FLAG = 3


def _merge_unknown_word_counts(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates per word, summing counts and keeping the earliest documents.

    The collected list stays small: a word has only a few partial aggregates, each with at most
    ``MIN_DOCS_TO_FLAG`` documents.
    """
    first_per_doc = (
        "filter(seen, (s, i) -> array_position(seen.doc_id, s.doc_id) = i + 1)"
    )
    return (
        tallies.groupBy("word")
        .agg(
            *sum_columns("n_docs"),
            sort_array(flatten(collect_list("earliest"))).alias("seen"),
        )
        .select(
            "word",
            "n_docs",
            F.slice(expr(first_per_doc), 1, MIN_DOCS_TO_FLAG).alias("earliest"),
        )
    )


UNKNOWN_WORD_COUNTS = Table(
    "tallies",
    "word string, n_docs bigint, earliest array<struct<seen_at: timestamp, doc_id: bigint>>",
    _merge_unknown_word_counts,
)


def flag_unknown_words(
    deliveries: DataFrame, model_folder: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Flag out-of-vocabulary words that occur in at least three documents.

    Each micro-batch appends a partial aggregate per word: a document count and the three earliest
    documents. These are merged on compaction or read. Spark's state store deduplicates word and
    document pairs across edits, so no batch needs to read earlier output. Read the result with
    :func:`get_flagged_words`.
    """
    model = load_model(deliveries.sparkSession, model_folder)
    frequencies = model.words.groupBy("word").agg(F.sum("freq").alias("frequency"))
    vocabulary = SkewedLookup.build(frequencies, ["word"])

    words = deliveries.withColumn("word", explode(distinct_words(col("text"))))
    candidate_words = vocabulary.not_in_head(
        words.select("word", "doc_id", "received_at")
    )
    distinct_word_docs = candidate_words.select("word", "doc_id").distinct()

    def process_batch(batch: DataFrame, _: Version) -> Changes:
        occurrences = batch.groupBy("word", "doc_id").agg(
            F.min("received_at").alias("seen_at"),
            count_if(col("received_at").isNull()).alias("n_docs"),
        )
        return {
            UNKNOWN_WORD_COUNTS: vocabulary.not_in_tail(
                _count_unknown_words(materialize(occurrences))
            )
        }

    combined_stream = candidate_words.unionByName(
        distinct_word_docs, allowMissingColumns=True
    )
    return start_append_stream(combined_stream, folder, process_batch, every)


def get_flagged_words(version: Version) -> DataFrame:
    """Return one row per flagged word, with the receipt times of its first and third documents."""
    seen_times = col("earliest.seen_at")
    return (
        version.read(UNKNOWN_WORD_COUNTS)
        .filter(col("n_docs") >= MIN_DOCS_TO_FLAG)
        .select(
            "word",
            "n_docs",
            array_min(seen_times).alias("first_seen"),
            array_max(seen_times).alias("flagged_at"),
        )
    )


def _count_unknown_words(occurrences: DataFrame) -> DataFrame:
    new_doc_counts = occurrences.groupBy("word").agg(*sum_columns("n_docs"))
    first_occurrences = top_n_per_group(
        occurrences, ["word"], [col("seen_at"), col("doc_id")], MIN_DOCS_TO_FLAG
    )
    earliest = first_occurrences.select(
        "word", array(struct("seen_at", "doc_id")).alias("earliest")
    )
    return _merge_unknown_word_counts(
        new_doc_counts.unionByName(earliest, allowMissingColumns=True)
    )
