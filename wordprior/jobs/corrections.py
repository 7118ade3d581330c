"""Apply editors' corrections of training lines to a saved model without retraining it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import merge_word_counts, explode_features
from wordprior.sources import schemas
from wordprior.sources.models import COUNTS
from wordprior.sources.versions import Table, Version
from wordprior.workspace import materialize


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("line_id").agg(F.max("change").alias("change"))


APPLIED_CHANGES = Table(
    "applied_changes",
    "line_id bigint, change struct<changed_at: timestamp, change_id: bigint, label: string>",
    _get_latest_changes,
)
MERGED_LINES = Table("merged_lines", "line_id bigint, week date")
INVALID_CHANGES = Table(
    "invalid_changes", f"{schemas.CORRECTIONS}, reason string", lambda df: df.distinct()
)


def apply_corrections(
    changes: DataFrame, train_docs: DataFrame, model_path: str
) -> Version:
    """Relabel and withdraw lines in the model that was trained on ``train_docs``.

    Only the latest valid change to each line is applied. It is recorded in ``APPLIED_CHANGES``,
    so duplicate, late and out-of-order changes are safe. Only changed lines are tokenised: their
    counts are subtracted from the old label and added to the new one. Changes that cannot be
    applied are written to ``INVALID_CHANGES`` with a reason. For a model built from weekly
    batches, a change to an unmerged line is deferred until that line is merged.
    """
    version = Version.open(changes.sparkSession, model_path).requiring(COUNTS)
    line_ids = broadcast_if_small(changes.select("line_id").distinct())
    lines = materialize(
        train_docs.join(line_ids, "line_id").select("line_id", "label", "text")
    )
    changes_with_reason = changes.withColumn("reason", _invalid_reason())
    reason = col("reason")
    latest_changes = _get_superseding_changes(
        get_valid_changes(changes), version.read(APPLIED_CHANGES)
    )
    deferred_changes = latest_changes.limit(0)
    if "batches" in version.notes:
        merged_lines = materialize(version.read(MERGED_LINES).join(line_ids, "line_id"))
        deferred_changes = latest_changes.join(merged_lines, "line_id", "left_anti")
        latest_changes = latest_changes.join(merged_lines, "line_id", "left_semi")
    changed_lines = materialize(latest_changes.join(lines, "line_id"))

    missing_line_reason = when(col("label").isNull(), "no_such_line")
    invalid_changes = (
        changes_with_reason.distinct()
        .join(lines, "line_id", "left")
        .select(*changes.columns, coalesce(reason, missing_line_reason).alias("reason"))
        .filter(reason.isNotNull())
    )
    return version.commit(
        append={
            COUNTS: _compute_count_deltas(changed_lines),
            APPLIED_CHANGES: changed_lines.select(*deferred_changes.columns)
            .union(deferred_changes)
            .drop("before"),
            INVALID_CHANGES: invalid_changes,
        }
    )


def apply_label_changes(docs: DataFrame, version: Version) -> DataFrame:
    """Relabel lines using the model's recorded changes. Withdrawn lines get a null label."""
    if APPLIED_CHANGES.name not in version.tables:
        return docs
    changes = broadcast_if_small(version.read(APPLIED_CHANGES))
    change = col("change")
    label = when(change.isNull(), col("label")).otherwise(change["label"])
    return (
        docs.join(changes, "line_id", "left").withColumn("label", label).drop("change")
    )


def _invalid_reason() -> Column:
    """Return why a change fails row-level validation, or null if it passes."""
    kind = col("kind")
    is_unknown_kind = ~kind.isin("relabel", "withdraw")
    is_missing_label = (kind == "relabel") & col("new_label").isNull()
    return when(is_unknown_kind, "unknown_kind").when(is_missing_label, "no_new_label")


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return each valid ``change`` with its ``line_id``. A withdrawal has a null label."""
    label = when(col("kind") == "relabel", col("new_label"))
    change = struct("changed_at", "change_id", label.alias("label"))
    return changes.filter(_invalid_reason().isNull()).select(
        "line_id", change.alias("change")
    )


def _get_superseding_changes(
    valid_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return each line's latest ``change`` if it is newer than any applied one (``before``)."""
    previous_change = col("before")
    return (
        _get_latest_changes(valid_changes)
        .join(applied_changes.withColumnRenamed("change", "before"), "line_id", "left")
        .filter(previous_change.isNull() | (col("change") > previous_change))
    )


def _compute_count_deltas(changed_lines: DataFrame) -> DataFrame:
    label_deltas = expr(
        "stack(2, if(before IS NULL, label, before.label), -1L, change.label, 1L)"
    )
    return merge_word_counts(
        changed_lines.select(label_deltas.alias("label", "freq"), "text")
        .filter(col("label").isNotNull())
        .select("label", explode_features(), "freq")
    )
