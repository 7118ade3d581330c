"""The idempotent ``foreachBatch`` sink shared by all streaming jobs.

These jobs accept arbitrarily late data, so they use no watermark. Per-day state is stored in
date-partitioned tables alongside the results, and each micro-batch reads only the days it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordprior.functions.times import DAY
from wordprior.sources.versions import Table, Version

# Micro-batch output: Table keys map to rows to append, and string keys to commit metadata (notes).
BatchOutputs = Mapping[Table | str, DataFrame | str]
BatchHandler = Callable[[DataFrame, Version], BatchOutputs]


def start_append_stream(
    stream: DataFrame, folder: str, process_batch: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a query that appends the output of ``process_batch`` to a versioned folder.

    ``process_batch`` receives each micro-batch and the folder's latest version. ``every`` is the
    trigger interval, such as ``"1 minute"``; if None, the query processes the available data and
    stops. Restarting on the same folder resumes from the checkpoint. The batch ID is committed with
    the data, so an already committed batch that Spark replays after a failure is skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        version = Version.open(batch.sparkSession, folder)
        if batch_id <= version.notes.get("last_batch", -1):
            # Spark's state store only advances if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        outputs = process_batch(batch, version).items()
        tables = {table: df for table, df in outputs if isinstance(table, Table)}
        notes = {name: value for name, value in outputs if isinstance(name, str)}
        version.commit(append=tables, last_batch=batch_id, **notes)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/progress").start()


def get_nearby_days(
    batch: DataFrame, day: Column, margin: timedelta = timedelta()
) -> set[date]:
    """Return the distinct dates in the batch, plus all dates within ``margin`` of them."""
    offsets = range(-margin.days, margin.days + 1)
    batch_days = batch.select(day.alias("day")).dropna().distinct().collect()
    return {
        batch_day + offset * DAY for [batch_day] in batch_days for offset in offsets
    }
