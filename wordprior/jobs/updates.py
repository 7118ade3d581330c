"""Incremental batch updates for a stored model and a stored prediction table.

Each batch is committed together with a digest of its rows, so a job can be stopped at any point and
rerun. A batch is skipped only if its rows match those last merged for it, so a week or day may
arrive in parts, late or more than once. A backlog of batches is computed in one pass.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, unix_micros, xxhash64

from wordprior.functions.scores import prediction_sort_key
from wordprior.functions.text import one_line
from wordprior.functions.times import DAY, WEEK, is_outside_periods, utc_day, utc_week
from wordprior.jobs.corrections import MERGED_LINES, apply_label_changes
from wordprior.operators.corpus import parse_lines
from wordprior.operators.model import count_words
from wordprior.sources.models import COUNTS, load_model
from wordprior.sources.versions import Table, Version
from wordprior.workspace import run_concurrently


def _keep_latest(predictions: DataFrame, *within: str) -> DataFrame:
    tiebreaker = prediction_sort_key(col("predicted"), col("score"))
    latest = F.min(
        struct(-unix_micros("received_at"), tiebreaker, "predicted", "score")
    )
    return predictions.groupBy(*within, "doc_id").agg(
        latest["predicted"].alias("predicted"),
        latest["score"].alias("score"),
        F.min("first_day").alias("first_day"),
        F.max("received_at").alias("received_at"),
    )


LATEST_PREDICTIONS = Table(
    "latest_predictions",
    "doc_id bigint, predicted string, score double, first_day date, received_at timestamp",
    _keep_latest,
)


def get_committed_batches(version: Version) -> set[date]:
    """Return the dates of the weekly or daily batches committed as of this version."""
    return {date.fromisoformat(batch) for batch in version.notes.get("batches", [])}


def _find_changed_batches(
    version: Version, df: DataFrame, batch: Column
) -> dict[date, str]:
    """Return the digest of each batch in ``df`` that is new or differs from its last merge."""
    row_hash = xxhash64(*df.columns).cast("decimal(19, 0)")
    digests = (
        df.groupBy(batch).agg(concat_ws(":", count("*"), F.sum(row_hash))).collect()
    )
    committed = version.notes.get("batches", {})
    return {
        day: digest
        for day, digest in sorted(digests)
        if committed.get(day.isoformat()) != digest
    }


def _commit_batches(
    version: Version, digests: dict[date, str], tables: dict[Table, DataFrame]
) -> Version:
    """Append the rows of each ``batch`` in a separate commit, earliest first."""

    def stage_table(table: Table) -> tuple[Table, dict]:
        return table, version.stage_by_date(tables[table], "batch")

    staged = run_concurrently(version.spark, stage_table, tables if digests else [])
    for batch, digest in digests.items():
        batch_parts = {table: parts[batch] for table, parts in staged if batch in parts}
        updated_digests = {
            **version.notes.get("batches", {}),
            batch.isoformat(): digest,
        }
        version = version.commit(append=batch_parts, batches=updated_digests)
    return version


def merge_weekly_batches(
    lines: DataFrame, model_folder: str, strict: bool = False
) -> Version:
    """Merge raw or parsed training lines into a stored model, in weekly batches by ``loaded_at``.

    The model tracks every merged ``line_id`` to avoid double counting, and a model without this
    record is rejected. For unchanged weeks, only the ids and timestamps of raw lines are read.
    Corrections that arrived before their line are applied now. Each count records the
    ``last_week`` that contributed to it.
    """
    version = Version.open(lines.sparkSession, model_folder)
    loaded_at = col("loaded_at")
    if version.tables and "batches" not in version.notes:
        raise ValueError(
            f"the model in {model_folder} does not say which lines it holds"
        )
    changed = _find_changed_batches(
        version, lines.select("line_id", loaded_at), utc_week(loaded_at)
    )
    committed = get_committed_batches(version)
    pending = lines.filter(
        is_outside_periods(loaded_at, committed - changed.keys(), WEEK)
    )
    if updated_weeks := committed & changed.keys():
        merged_lines = version.read(MERGED_LINES).filter(
            col("week").isin(updated_weeks)
        )
        pending = pending.join(merged_lines, "line_id", "left_anti")

    docs = parse_lines(pending, strict) if "value" in lines.columns else pending
    docs = docs.withColumn("batch", utc_week(loaded_at))
    batch = col("batch")
    tables = {
        COUNTS: count_words(apply_label_changes(docs, version), ["batch"]).withColumn(
            "last_week", batch
        ),
        MERGED_LINES: docs.select("line_id", batch.alias("week"), batch),
    }
    return _commit_batches(version, changed, tables)


def upsert_predictions(
    deliveries: DataFrame, model_folder: str, folder: str, replay: bool = False
) -> Version:
    """Score deliveries and upsert the predictions, in daily batches by ``received_at``.

    The latest delivery of each document takes precedence, even if days are merged out of order or
    in parts. Unchanged days are not rescored unless ``replay`` is set.
    """
    spark = deliveries.sparkSession
    received_at = col("received_at")
    version = Version.open(spark, folder)
    docs = deliveries.select("doc_id", received_at, one_line(col("text")).alias("text"))
    baseline_version = Version(spark, folder) if replay else version
    changed = _find_changed_batches(baseline_version, docs, utc_day(received_at))
    pending = docs.filter(
        is_outside_periods(
            received_at, get_committed_batches(version) - {*changed}, DAY
        )
    )
    classified = load_model(spark, model_folder).scorer().classify_rows(pending)
    batched = classified.withColumns(
        dict.fromkeys(["batch", "first_day"], utc_day(received_at))
    )
    return _commit_batches(
        version, changed, {LATEST_PREDICTIONS: _keep_latest(batched, "batch")}
    )


def latest_predictions(version: Version) -> DataFrame:
    """Return each document's latest prediction, with its first and last delivery dates."""
    last_day = utc_day(col("received_at"))
    return (
        version.read(LATEST_PREDICTIONS)
        .withColumn("last_day", last_day)
        .drop("received_at")
    )
