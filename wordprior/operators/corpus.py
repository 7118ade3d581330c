"""Convert raw lines, tables and deliveries into documents (``doc_id``, ``label``, ``text``)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    posexplode,
    raise_error,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from wordprior.functions.lines import defect, parse_fields, is_well_formed
from wordprior.functions.text import Tokenizer, has_words, one_line
from wordprior.workspace import materialize


def union_with_key(dfs: Mapping[object, DataFrame], key_column: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's key as a leading ``key_column``."""
    tagged_dfs = (df.select(lit(key).alias(key_column), "*") for key, df in dfs.items())
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def fingerprint(df: DataFrame) -> Column:
    """Hash all columns, distinguishing null from empty and preserving timestamp microseconds."""
    hash_columns = [
        unix_micros(name).alias(name) if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    return unhex(sha2(to_json(struct(*hash_columns)), 256))


def parse_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the ``value`` column into ``doc_id``, ``label`` and ``text``, then drop it.

    A malformed line fails the job if ``strict``, and is skipped otherwise.
    """
    line = col("value")
    is_valid = is_well_formed(line)
    if strict:
        error_message = format_string(
            "malformed corpus line (%s): %s", defect(line), line
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return lines.filter(is_valid).withColumns(parse_fields(line)).drop("value")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_lines` skips, with an added ``reason`` column."""
    line = col("value")
    return lines.filter(~is_well_formed(line)).withColumn("reason", defect(line))


def as_documents(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str | None = None,
) -> DataFrame:
    """Map a table to the document schema, keeping the id's type and casting the label to string."""
    label = [col(label_column).cast("string").alias("label")] if label_column else []
    text = one_line(col(text_column))
    return df.select(col(id_column).alias("doc_id"), *label, text.alias("text"))


def explode_tokens(
    docs: DataFrame, tokenizer: Tokenizer, token_column: str
) -> DataFrame:
    """Replace ``text`` with one row per token, with a zero-based ``pos`` and ``token_column``."""
    return docs.select(
        "*", posexplode(tokenizer(col("text"))).alias("pos", token_column)
    ).drop("text")


def _get_latest_values(
    df: DataFrame, timestamp_column: str, value: Column, name: str
) -> DataFrame:
    sort_key = struct((-unix_micros(timestamp_column)).alias("age"), value.alias(name))
    return df.groupBy("doc_id").agg(F.min(sort_key)[name].alias(name))


def latest_texts(deliveries: DataFrame) -> DataFrame:
    """Return the latest received ``text`` per document, breaking ties by smallest value."""
    return _get_latest_values(deliveries, "received_at", one_line(col("text")), "text")


def get_latest_labels(annotations: DataFrame) -> DataFrame:
    """Return the latest non-null ``label`` per document, breaking ties by smallest value."""
    label = col("label")
    return _get_latest_values(
        annotations.filter(label.isNotNull()), "labeled_at", label, "label"
    )


def get_annotated_documents(deliveries: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the latest label and text of each delivered document that has a label."""
    return get_latest_labels(annotations).join(latest_texts(deliveries), "doc_id")


def build_line_status_report(
    train_lines: DataFrame, test_lines: DataFrame
) -> DataFrame:
    """Count lines per corpus, source and status: the first failed validation check, or ``ok``.

    Besides malformed lines, the report flags lines that parse but distort results: ``empty_id``,
    ``empty_label``, ``untrained_label`` (test lines only) and ``no_words``.
    """
    fields = parse_fields(col("value"))
    status = coalesce(
        defect(col("value")),
        when(fields["doc_id"] == "", "empty_id")
        .when(fields["label"] == "", "empty_label")
        .when(~has_words(fields["text"]), "no_words")
        .otherwise("ok"),
    )
    label = when(is_well_formed(col("value")), fields["label"])

    def count_by_status_and_label(lines: DataFrame) -> DataFrame:
        grouped = lines.groupBy("source", status.alias("status"), label.alias("label"))
        return grouped.agg(
            count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
        )

    train_counts = materialize(count_by_status_and_label(train_lines))
    trained_labels = train_counts.select("label", lit(True).alias("trained")).distinct()
    is_untrained = col("trained").isNull() & col("status").isin("no_words", "ok")
    test_counts = (
        count_by_status_and_label(test_lines)
        .join(trained_labels, "label", "left")
        .withColumn(
            "status", when(is_untrained, "untrained_label").otherwise(col("status"))
        )
        .drop("trained")
    )
    return (
        union_with_key({"train": train_counts, "test": test_counts}, "corpus")
        .groupBy("corpus", "source", "status")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )
