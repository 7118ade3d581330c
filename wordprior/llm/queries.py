"""Report queries that run the operators with production settings on a warehouse directory.

Each query takes ``(spark, data_dir)``. Texts and token ids are reported as digests, which makes
two runs cheap to compare; the operators themselves return the full content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    when,
)

from wordprior.llm.decontamination import find_contamination
from wordprior.llm.documents import WHITE_SPACE
from wordprior.llm.line_dedup import dedup_lines
from wordprior.llm.neighbours import nearest_neighbours
from wordprior.llm.packing import pack_by_retrieval
from wordprior.llm.passage_dedup import dedup_passages
from wordprior.llm.quality import QualityModel, grade_quality
from wordprior.llm.simhash import near_duplicate_groups
from wordprior.llm.suffix_dedup import dedup_bytes
from wordprior.llm.token_files import read_token_files, write_token_files
from wordprior.llm.tokenizer import Vocabulary
from wordprior.llm.toxicity import ToxicityModel, score_toxicity
from wordprior.plans.warehouse import Warehouse
from wordprior.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUERY_ID_MODULUS = 20
JUNK, OFFENSIVE, CLEAN = range(3)


def load_production_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the training data's tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.load(spark, path, EOS_TOKEN_ID)


def is_held_out() -> Column:
    """Return a predicate for the third of ``doc_id`` values held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out split."""
    return Warehouse(spark, data_dir).table("labels").filter(~is_held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document that contains a benchmark item, with the item and its containment."""
    warehouse = Warehouse(spark, data_dir)
    return find_contamination(
        warehouse.table("documents"), warehouse.table("benchmark")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, load_production_vocabulary(spark)
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document segment in the packed 4096-token sequences."""
    segments = pack_by_retrieval(
        _read_documents(spark, data_dir), load_production_vocabulary(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's dropped boilerplate line count and a digest of the remaining text."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed as duplicates of earlier documents, and a digest of the rest."""
    irregular_whitespace = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
    normalized_text = regexp_replace(
        btrim("text", lit(WHITE_SPACE)), irregular_whitespace, " "
    )
    return dedup_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed duplicate byte count and a digest of the remaining bytes."""
    n_spans = size("spans").cast("long").alias("n_spans")
    return dedup_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade and whether it is likely to grade above junk.

    The ``quality`` and ``toxic`` flags map to a grade: 0 for junk, 1 for toxic prose and 2 for
    clean prose.
    """
    docs = _read_documents(spark, data_dir)
    grade = when(col("quality") == 0, JUNK).when(
        col("quality") == 1, when(col("toxic") == 1, OFFENSIVE).otherwise(CLEAN)
    )
    ratings = read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    grades = grade_quality(docs, QualityModel.fit(docs, ratings), min_grade=JUNK + 1)
    return grades.withColumn("held_out", is_held_out())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ``vec_id`` is divisible by 20."""
    embeddings = Warehouse(spark, data_dir).table("embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )
