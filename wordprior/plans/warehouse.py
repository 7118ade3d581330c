"""Access to the plans' input Parquet tables and the datasets commonly derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wordprior.operators.corpus import as_documents, parse_lines
from wordprior.operators.model import CountModel, count_words
from wordprior.operators.scorer import Scorer
from wordprior.sources import schemas
from wordprior.sources.models import save_counts
from wordprior.sources.text_files import write_lines
from wordprior.workspace import (
    run_concurrently,
    new_scratch_path,
    ensure_min_partitions,
)

_SCHEMAS = {
    "train_lines": schemas.LINES,
    "test_lines": schemas.LINES,
    "incoming_docs": schemas.DELIVERIES,
    "true_labels": schemas.ANNOTATIONS,
    "line_corrections": schemas.CORRECTIONS,
    "class_catalog": schemas.CATALOG,
}


@dataclass
class Warehouse:
    """The tables ``<folder>/<name>.parquet``. Malformed corpus lines give no documents."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table, applying its schema if one is defined."""
        reader = self.spark.read
        if name in _SCHEMAS:
            reader = reader.schema(_SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def texts(self, name: str) -> DataFrame:
        """Read a table with enough partitions to use every core, for expensive per-row processing."""
        return ensure_min_partitions(self.table(name))

    def corpus_files(self, *corpora: str) -> dict[str, str]:
        """Export the raw ``train`` or ``test`` lines for jobs that read text files."""

        def write_corpus(corpus: str) -> tuple[str, str]:
            output_dir = new_scratch_path(self.spark, f"{corpus}-corpus")
            write_lines(self.table(f"{corpus}_lines"), output_dir)
            return corpus, output_dir

        return dict(run_concurrently(self.spark, write_corpus, corpora))

    def stored_model(self) -> str:
        """Fit a model on the training lines, save it to a new directory and return the path."""
        return save_counts(
            count_words(self.train_docs), new_scratch_path(self.spark, "model")
        ).folder

    @cached_property
    def train_docs(self) -> DataFrame:
        """Parsed ``train_lines``, including ``line_id``, ``source`` and ``loaded_at``."""
        return parse_lines(self.texts("train_lines"), strict=False)

    @cached_property
    def test_docs(self) -> DataFrame:
        """Parsed ``test_lines``, including ``line_id``, ``source`` and ``loaded_at``."""
        return parse_lines(self.texts("test_lines"), strict=False)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The ``incoming_docs`` table with all columns."""
        return self.texts("incoming_docs")

    @property
    def incoming_docs(self) -> DataFrame:
        """The deliveries as documents, with only ``doc_id`` and ``text``."""
        return as_documents(self.deliveries)

    @property
    def annotations(self) -> DataFrame:
        """The ``true_labels`` table of human-assigned labels for delivered documents."""
        return self.table("true_labels")

    @cached_property
    def model(self) -> CountModel:
        """The count model fitted on all training lines."""
        return CountModel.fit(self.train_docs)

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer for :attr:`model`."""
        return self.model.scorer()

    @property
    def test_outcomes(self) -> DataFrame:
        """The ground-truth ``label`` and ``predicted`` class for each test document ID."""
        return self.scorer.predict(self.test_docs)

    @property
    def test_scores(self) -> DataFrame:
        """The ground-truth ``label`` and per-class scores for each test document ID."""
        return self.scorer.score_documents(self.test_docs)

    @property
    def incoming_scores(self) -> DataFrame:
        """The per-class scores for each incoming document."""
        return self.scorer.score_documents(self.incoming_docs)
