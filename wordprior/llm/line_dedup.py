"""Removes boilerplate lines, those that many documents share, with built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
)

from wordprior.llm.documents import (
    WHITE_SPACE,
    attach,
    deduplicate_by_key,
    sanitize_text,
)
from wordprior.llm.tables import join_salted, scratch_table


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_length: int = 20) -> DataFrame:
    """Drop each line that ``min_docs`` or more documents hold, from all but the last of them.

    Lines end at LF. They are compared without the white space around them and with A-Z in lower
    case, and only if that leaves ``min_length`` characters. The document with the largest id keeps
    all its copies of such a line, and repeats within a document count once. A null or empty text is
    one empty line; other odd rows are read as :mod:`wordprior.llm` describes.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` before dropping, ``n_dropped`` and the
    input row as the struct ``original``. Only 128-bit hashes are shuffled to find the lines.
    """
    rows = deduplicate_by_key(docs).select(
        col("doc_id").cast("long"), struct("*").alias("original")
    )
    lines = split(sanitize_text(col("original.text")), "\n")
    places = scratch_table(_hash_lines(rows, lines, min_length), "lines")
    common = (
        places.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("n_docs"),
            F.max("doc_id").alias("keeper"),
            count("*").alias("n_rows"),
        )
        .filter(col("n_docs") >= min_docs)
    )
    dropped = (
        join_salted(places, common, "line_hash")
        .filter(col("doc_id") != col("keeper"))
        .groupBy("doc_id")
        .agg(collect_list("position").alias("dropped"))
    )

    marked = attach(rows, dropped, "left").withColumns(
        {"lines": lines, "dropped": coalesce("dropped", array().cast("array<int>"))}
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return marked.select(
        "doc_id",
        array_join(transform(kept, lambda at: col("lines")[at]), "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        "original",
    )


def _hash_lines(rows: DataFrame, lines: Column, min_length: int) -> DataFrame:
    """The ``doc_id``, ``position`` and ``line_hash`` of every line that is long enough."""
    stripped = btrim("line", lit(WHITE_SPACE))
    key = translate(stripped, ascii_uppercase, ascii_lowercase)
    return (
        rows.select("doc_id", posexplode(lines).alias("position", "line"))
        .filter(length(stripped) >= min_length)
        .select("doc_id", "position", unhex(md5(key)).alias("line_hash"))
    )
