"""Plans that backfill a streaming job from the stored tables and return its persisted output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordprior.jobs.weekly_models import publish_weekly_models
from wordprior.operators.model import CountModel
from wordprior.plans.warehouse import Warehouse
from wordprior.sources.file_streams import replay_lines, replay_table
from wordprior.sources.models import COUNTS
from wordprior.sources.versions import Version
from wordprior.streaming import accuracy, classification, unknown_words
from wordprior.streaming.training import train_stream
from wordprior.workspace import new_scratch_path

_N_BATCHES = 3


def _replay_deliveries(tables: Warehouse) -> DataFrame:
    return replay_table(tables.table("incoming_docs"), "received_at", _N_BATCHES)


def _run_to_completion(
    job: Callable[..., StreamingQuery], stream: DataFrame, *job_args
) -> Version:
    output_dir = new_scratch_path(stream.sparkSession, "stream")
    job(stream, *job_args, output_dir).awaitTermination()
    return Version.open(stream.sparkSession, output_dir)


def stream_train_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on a stream of corpus files and return the model's probabilities."""
    lines = replay_lines(
        Warehouse(spark, data_dir).table("train_lines"), "loaded_at", _N_BATCHES
    )
    return (
        CountModel(_run_to_completion(train_stream, lines).read(COUNTS))
        .probabilities()
        .drop("prior")
    )


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the deduplicated stream of deliveries with the stored model."""
    tables = Warehouse(spark, data_dir)
    job = classification.classify_stream
    version = _run_to_completion(job, _replay_deliveries(tables), tables.stored_model())
    return version.read(classification.PREDICTIONS).drop("fingerprint", "day")


def stream_class_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late deliveries per predicted class and six-hour creation-time window."""
    tables = Warehouse(spark, data_dir)
    job = classification.count_class_volumes
    version = _run_to_completion(job, _replay_deliveries(tables), tables.stored_model())
    return version.read(classification.CLASS_VOLUMES)


def stream_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy of streaming predictions against labels that arrive within a week."""
    tables = Warehouse(spark, data_dir)
    job = accuracy.track_accuracy
    annotations = replay_table(tables.annotations, "labeled_at", _N_BATCHES)
    version = _run_to_completion(
        job, _replay_deliveries(tables), annotations, tables.stored_model()
    )
    return accuracy.compute_daily_accuracy(version)


def stream_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-vocabulary words in at least three incoming documents as a retraining signal."""
    tables = Warehouse(spark, data_dir)
    job = unknown_words.flag_unknown_words
    version = _run_to_completion(job, _replay_deliveries(tables), tables.stored_model())
    return unknown_words.get_flagged_words(version)


def stream_classify_refreshed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test line with the weekly model that was active at its load time."""
    tables = Warehouse(spark, data_dir)
    job = classification.classify_with_weekly_models
    models_dir = new_scratch_path(spark, "weekly-models")
    models = publish_weekly_models(
        tables.train_docs, models_dir, complete_until=date.max
    )
    lines = replay_table(tables.table("test_lines"), "loaded_at", _N_BATCHES)
    return _run_to_completion(job, lines, models.folder).read(
        classification.LINE_PREDICTIONS
    )
