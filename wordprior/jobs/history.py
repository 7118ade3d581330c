"""Incrementally update a model with new lines and corrections, keeping its daily history.

The folder stores the lines, the valid changes and the daily count deltas. Each run recomputes the
label history of only the affected lines and appends the resulting deltas. Input may therefore be
partial, late or duplicated, and a correction may arrive before its line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lead, struct

from wordprior.functions.times import utc_day
from wordprior.jobs.corrections import APPLIED_CHANGES, get_valid_changes
from wordprior.operators.groups import sum_columns
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, merge_word_counts, explode_features
from wordprior.sources.versions import Table, Version
from wordprior.workspace import materialize


def _aggregate_deltas(differences: DataFrame) -> DataFrame:
    return merge_word_counts(differences, ["day"]).filter(col("freq") != 0)


LINES = Table("lines", "line_id bigint, loaded date, label string, text string")
CHANGES = Table("changes", APPLIED_CHANGES.columns)
DAILY_DIFFERENCES = Table(
    "daily_differences",
    "day date, label string, word string, freq bigint",
    _aggregate_deltas,
)


def extend_history(docs: DataFrame, changes: DataFrame, folder: str) -> Version:
    """Ingest the parsed training lines and editor changes that are not yet stored in the folder."""
    version = Version.open(docs.sparkSession, folder)
    lines = docs.select(
        "line_id", utc_day(col("loaded_at")).alias("loaded"), "label", "text"
    )
    valid_changes = get_valid_changes(changes).distinct()
    affected_ids = broadcast_if_small(
        lines.select("line_id").union(valid_changes.select("line_id"))
    )
    old_lines, old_changes = (
        materialize(version.read(table).join(affected_ids, "line_id", "left_semi"))
        for table in (LINES, CHANGES)
    )
    new_lines = materialize(lines.join(old_lines, "line_id", "left_anti"))
    new_changes = materialize(
        valid_changes.join(old_changes, valid_changes.columns, "left_anti")
    )

    all_lines = old_lines.union(new_lines)
    retractions = _get_label_deltas(old_lines, old_changes).withColumn(
        "freq", -col("freq")
    )
    label_deltas = (
        _get_label_deltas(all_lines, old_changes.union(new_changes))
        .union(retractions)
        .groupBy("line_id", "day", "label")
        .agg(*sum_columns("freq"))
        .filter(col("freq") != 0)
    )
    word_deltas = label_deltas.join(
        all_lines.select("line_id", "text"), "line_id"
    ).select("day", "label", explode_features(), "freq")
    return version.commit(
        append={
            LINES: new_lines,
            CHANGES: new_changes,
            DAILY_DIFFERENCES: _aggregate_deltas(word_deltas),
        }
    )


def get_model_as_of(version: Version, day: date) -> CountModel:
    """Return the model built from all lines and changes up to the end of the given UTC day."""
    deltas = (
        version.requiring(DAILY_DIFFERENCES)
        .read(DAILY_DIFFERENCES)
        .filter(col("day") <= day)
    )
    return CountModel(materialize(merge_word_counts(deltas).filter(col("freq") > 0)))


def get_count_history(version: Version) -> DataFrame:
    """Return each count with its validity interval, ``valid_from`` to ``valid_to`` (exclusive)."""
    word_window = Window.partitionBy("label", "word").orderBy("day")
    intervals = version.read(DAILY_DIFFERENCES).select(
        "label",
        "word",
        col("day").alias("valid_from"),
        lead("day").over(word_window).alias("valid_to"),
        F.sum("freq").over(word_window).alias("n_lines"),
    )
    return intervals.filter(col("n_lines") > 0)


def _get_label_deltas(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a row for each ``day`` a line gains (``freq`` 1) or loses (-1) a ``label``."""
    effective_day = greatest("loaded", utc_day(col("change.changed_at"))).alias("day")
    events = lines.select("line_id", col("loaded").alias("day"), "label").unionByName(
        changes.join(lines, "line_id").select(
            "line_id", effective_day, "change.label", "change"
        ),
        allowMissingColumns=True,
    )
    latest_label = F.max(struct("change", "label"))["label"].alias("after")
    return (
        events.groupBy("line_id", "day")
        .agg(latest_label)
        .withColumn(
            "before", lag("after").over(Window.partitionBy("line_id").orderBy("day"))
        )
        .select(
            "line_id",
            "day",
            expr("stack(2, after, 1L, before, -1L)").alias("label", "freq"),
        )
        .filter(col("label").isNotNull())
    )
