"""Streaming document classification."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wordprior.functions.text import one_line
from wordprior.functions.times import to_micros, period_start, utc_day, utc_week
from wordprior.jobs.weekly_models import (
    list_effective_dates,
    published_through,
    get_weekly_model,
)
from wordprior.operators.corpus import fingerprint, parse_lines, union_with_key
from wordprior.operators.groups import sum_columns
from wordprior.operators.model import CountModel
from wordprior.operators.scorer import Scorer
from wordprior.sources.models import load_model
from wordprior.sources.versions import Changes, Table, Version, get_version_files_glob
from wordprior.streaming.sink import BatchOutputs, get_nearby_days, start_append_stream

PREDICTIONS = Table(
    "predictions",
    "fingerprint binary, day date, doc_id bigint, received_at timestamp, predicted string, "
    "score double",
    by_day="day",
)
CLASS_VOLUMES = Table(
    "class_volumes",
    "window_start timestamp, predicted string, n_on_time bigint, n_late bigint",
    lambda parts: parts.groupBy("window_start", "predicted").agg(
        *sum_columns("n_on_time", "n_late")
    ),
)
LINE_PREDICTIONS = Table(
    "line_predictions",
    "line_id bigint, model_week date, predicted string, score double",
)
PENDING_LINES = Table(
    "waiting_lines", "line_id bigint, model_week date, text string", by_day="model_week"
)


def predict_new_deliveries(
    scorer: Scorer, deliveries: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return ``PREDICTIONS`` rows for the distinct deliveries not already in ``existing``."""
    docs = deliveries.select(
        fingerprint(deliveries).alias("fingerprint"),
        utc_day(col("received_at")).alias("day"),
        "doc_id",
        "received_at",
        one_line(col("text")).alias("text"),
    )
    new_docs = docs.join(existing.select("fingerprint"), "fingerprint", "left_anti")
    return scorer.classify_rows(new_docs).select(*existing.columns)


def classify_stream(
    deliveries: DataFrame, model_folder: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and classify deliveries, appending the results to ``PREDICTIONS``.

    Duplicates share the same ``received_at``, so each micro-batch is checked only against its own
    date partitions, and duplicates are detected no matter how late they arrive.
    """
    scorer = load_model(deliveries.sparkSession, model_folder).scorer()

    def process_batch(batch: DataFrame, version: Version) -> Changes:
        existing = version.read(
            PREDICTIONS, get_nearby_days(batch, utc_day(col("received_at")))
        )
        return {PREDICTIONS: predict_new_deliveries(scorer, batch, existing)}

    return start_append_stream(deliveries, folder, process_batch, every)


def count_class_volumes(
    deliveries: DataFrame,
    model_folder: str,
    folder: str,
    every: str | None = None,
    window: timedelta = timedelta(hours=6),
    late_after: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Count deliveries per predicted class and ``created_at`` window into ``CLASS_VOLUMES``.

    Deliveries delayed by more than ``late_after`` still update their window, under ``n_late``.
    If ``created_at`` is null, ``received_at`` is used as the event time.
    """
    scorer = load_model(deliveries.sparkSession, model_folder).scorer()
    event_time = coalesce("created_at", "received_at")
    delay_micros = unix_micros("received_at") - unix_micros(event_time)

    def process_batch(batch: DataFrame, _: Version) -> Changes:
        docs = batch.select(
            period_start(event_time, window).alias("window_start"),
            (delay_micros > to_micros(late_after)).alias("late"),
            one_line(col("text")).alias("text"),
        )
        per_window = scorer.classify_rows(docs).groupBy("window_start", "predicted")
        volumes = per_window.agg(
            expr("sum(if(late, 0, n_copies))").alias("n_on_time"),
            expr("sum(if(late, n_copies, 0))").alias("n_late"),
        )
        return {CLASS_VOLUMES: volumes}

    return start_append_stream(deliveries, folder, process_batch, every)


def classify_with_weekly_models(
    lines: DataFrame, models_folder: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Classify each line with the model as of its ``loaded_at`` and append to ``LINE_PREDICTIONS``.

    ``models_folder`` is written by :func:`publish_weekly_models`. Lines whose weekly model is not
    yet published are buffered in ``PENDING_LINES``. Each publication triggers a micro-batch that
    processes the lines waiting for it, so results do not depend on processing time. Lines that
    predate the first model get a null prediction.
    """
    spark = lines.sparkSession
    scorer_cache = _WeeklyScorerCache()
    model_week = col("model_week")

    def process_batch(batch: DataFrame, version: Version) -> BatchOutputs:
        models_version = Version.open(batch.sparkSession, models_folder)
        cutoff_date = published_through(models_version)
        pending_weeks = {
            day
            for day in version.days(PENDING_LINES)
            if published_through(version) < day
        }
        new_lines = parse_lines(batch, strict=False).select(
            "line_id", utc_week(col("loaded_at")).alias("model_week"), "text"
        )
        effective_dates = lit(list_effective_dates(models_version)).cast("array<date>")
        is_published = model_week <= lit(cutoff_date.isoformat()).cast("date")
        docs = (
            new_lines.filter(is_published)
            .unionByName(
                version.read(
                    PENDING_LINES, {day for day in pending_weeks if day <= cutoff_date}
                )
            )
            .withColumn(
                "monday",
                array_max(F.filter(effective_dates, lambda day: day <= model_week)),
            )
        )
        null_prediction = {
            "predicted": lit(None).cast("string"),
            "score": lit(None).cast("double"),
        }
        result = (
            docs.filter(col("monday").isNull())
            .drop("text", "monday")
            .withColumns(null_prediction)
        )
        required_dates = {
            row.monday for row in docs.select("monday").dropna().distinct().collect()
        }
        if required_dates:
            classified = scorer_cache.covering(
                models_version, required_dates
            ).classify_rows(docs)
            result = result.unionByName(classified.select(*result.columns))
        return {
            LINE_PREDICTIONS: result,
            PENDING_LINES: new_lines.filter(~is_published),
            "published_through": cutoff_date.isoformat(),
        }

    # Emit a blank line per model commit to trigger a micro-batch. Parsing drops it as malformed.
    commits = spark.readStream.text(get_version_files_glob(models_folder)).withColumn(
        "value", lit("")
    )
    combined_stream = lines.unionByName(commits, allowMissingColumns=True)
    return start_append_stream(combined_stream, folder, process_batch, every)


class _WeeklyScorerCache:
    """Caches the latest scorer, rebuilding it only when a batch needs a model it does not cover."""

    def __init__(self) -> None:
        self._mondays: set[date] = set()
        self._scorer: Scorer | None = None

    def covering(self, models_version: Version, effective_dates: set[date]) -> Scorer:
        if not effective_dates <= self._mondays:
            counts = {
                day: get_weekly_model(models_version, day).counts
                for day in effective_dates
            }
            self._scorer = CountModel(
                union_with_key(counts, "monday"), ("monday",)
            ).scorer()
            self._mondays = effective_dates
        return self._scorer
