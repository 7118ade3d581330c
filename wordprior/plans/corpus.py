"""Plans that read, validate, tokenize and write corpus lines."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wordprior.functions.lines import parse_fields
from wordprior.functions.text import distinct_words, scoring_tokens, words
from wordprior.jobs.corpus_files import DOCUMENTS, export, ingest
from wordprior.operators.corpus import (
    build_line_status_report,
    explode_tokens,
    union_with_key,
)
from wordprior.plans.warehouse import Warehouse
from wordprior.sources.text_files import read_lines, write_lines
from wordprior.workspace import run_concurrently, new_scratch_path

_FILE_STYLES = list(product(["\n", "\r\n"], ["none", "gzip"]))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both corpora through plain and gzip files with LF and CRLF line endings."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "mixed-files")
    corpora = {
        corpus: warehouse.table(f"{corpus}_lines") for corpus in ("train", "test")
    }
    style_bucket = pmod(F.hash("line_id"), lit(len(_FILE_STYLES)))

    def write_shard(shard: tuple[str, int]) -> None:
        corpus, style_index = shard
        lines = corpora[corpus].filter(style_bucket == style_index)
        write_lines(
            lines, f"{output_dir}/{corpus}/{style_index}", *_FILE_STYLES[style_index]
        )

    run_concurrently(spark, write_shard, product(corpora, range(len(_FILE_STYLES))))
    return union_with_key(
        {name: read_lines(spark, f"{output_dir}/{name}/*") for name in corpora},
        "corpus",
    )


def parse_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, label and text of each well-formed training line."""
    return Warehouse(spark, data_dir).train_docs.select(
        "line_id", "doc_id", "label", "text"
    )


def ingest_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and test files into one document table, quarantining malformed lines."""
    corpora = Warehouse(spark, data_dir).corpus_files("train", "test")
    return ingest(spark, corpora, new_scratch_path(spark, "documents")).read(DOCUMENTS)


def validate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per source that would fail a strict run or silently distort its result."""
    warehouse = Warehouse(spark, data_dir)
    return build_line_status_report(
        warehouse.table("train_lines"), warehouse.table("test_lines")
    )


def export_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labeled incoming documents as corpus files and read the lines back."""
    warehouse = Warehouse(spark, data_dir)
    files = export(
        warehouse.deliveries, warehouse.annotations, new_scratch_path(spark, "export")
    )
    doc_id = parse_fields(col("value"))["doc_id"].cast("long")
    return read_lines(spark, files).select(doc_id.alias("doc_id"), "value")


def doc_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and ground-truth label of each test line."""
    return Warehouse(spark, data_dir).test_docs.select("line_id", "doc_id", "label")


def train_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words of each training line with their positions."""
    docs = Warehouse(spark, data_dir).train_docs
    return explode_tokens(docs.select("line_id", "doc_id", "text"), words, "word")


def doc_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words of each training line."""
    docs = Warehouse(spark, data_dir).train_docs
    return explode_tokens(docs, distinct_words, "word").select(
        "line_id", "doc_id", "word"
    )


def class_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training line's distinct (label, word) pairs, which training aggregates."""
    docs = Warehouse(spark, data_dir).train_docs
    return explode_tokens(docs, distinct_words, "word").select(
        "line_id", "label", "word"
    )


def score_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test line's scoring tokens by position, including duplicates and empty tokens."""
    docs = Warehouse(spark, data_dir).test_docs
    return explode_tokens(
        docs.select("line_id", "doc_id", "text"), scoring_tokens, "token"
    )
