"""Plans that keep stored models and predictions up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, unix_seconds

from wordprior.jobs import history, serving
from wordprior.jobs.corrections import apply_corrections
from wordprior.jobs.feedback import retrain
from wordprior.jobs.updates import (
    merge_weekly_batches,
    latest_predictions,
    upsert_predictions,
)
from wordprior.operators.corpus import get_annotated_documents
from wordprior.operators.model import CountModel
from wordprior.plans.warehouse import Warehouse
from wordprior.sources.models import COUNTS, ModelRegistry, load_count_model
from wordprior.sources.versions import Version
from wordprior.workspace import new_scratch_path


def incremental_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored model in weekly batches, tracking the last week each count increased."""
    lines = Warehouse(spark, data_dir).texts("train_lines")
    version = merge_weekly_batches(lines, new_scratch_path(spark, "model"))
    probabilities = CountModel(version.read(COUNTS)).probabilities()
    return probabilities.select(
        "label", "word", "n_docs", "doc_freq", "prob", "last_week"
    )


def apply_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply relabel and withdraw corrections to the stored model and return its probabilities."""
    tables = Warehouse(spark, data_dir)
    corrections = tables.table("line_corrections")
    version = apply_corrections(corrections, tables.train_docs, tables.stored_model())
    return load_count_model(version).probabilities().drop("prior")


def retrain_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate model with labelled deliveries added; promote it if it is more accurate."""
    tables = Warehouse(spark, data_dir)
    feedback = get_annotated_documents(tables.deliveries, tables.annotations)
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    return retrain(tables.model, feedback, tables.test_docs, registry)


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches of deliveries into a table of the latest prediction per document."""
    tables = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    return latest_predictions(
        upsert_predictions(tables.deliveries, tables.stored_model(), output_dir)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priors, word probabilities and test predictions changed by line corrections."""
    tables = Warehouse(spark, data_dir)
    old_version = Version.open(spark, tables.stored_model())
    new_version = apply_corrections(
        tables.table("line_corrections"), tables.train_docs, old_version.folder
    )
    return serving.compare_versions(old_version, new_version, tables.test_docs)


def classify_with_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote and calibrate the better model, then load it to classify incoming documents."""
    tables = Warehouse(spark, data_dir)
    registry_dir = new_scratch_path(spark, "registry")
    feedback = get_annotated_documents(tables.deliveries, tables.annotations)
    retrain(
        tables.model, feedback, tables.test_docs, ModelRegistry(spark, registry_dir)
    )
    serving.calibrate_active_model(registry_dir, tables.test_docs)
    output_dir = new_scratch_path(spark, "predictions")
    return serving.classify_with_active(
        registry_dir, tables.incoming_docs, output_dir
    ).drop("version")


def maintain_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of model counts with their validity date ranges (SCD Type 2).

    The history is backfilled in two runs, split at the mean load timestamp.
    """
    tables = Warehouse(spark, data_dir)
    history_dir = new_scratch_path(spark, "history")
    loaded_ts = unix_seconds("loaded_at")
    changed_ts = unix_seconds("changed_at")
    cutoff_ts = tables.table("train_lines").agg(avg(loaded_ts)).first()[0] or 0
    for is_before_cutoff in (True, False):
        docs = tables.train_docs.filter((loaded_ts < cutoff_ts) == is_before_cutoff)
        corrections = tables.table("line_corrections").filter(
            (changed_ts < cutoff_ts) == is_before_cutoff
        )
        version = history.extend_history(docs, corrections, history_dir)
    return history.get_count_history(version)
