"""Publish a model version for each Monday, trained on all lines loaded before that day.

Each version adds one week's counts to the previous version. The folder also stores a watermark,
the last Monday for which it is complete, to distinguish empty weeks from unpublished ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, concat_ws, count, date_add, xxhash64

from wordprior.functions.times import DAY, WEEK, midnight, utc_week
from wordprior.operators.model import CountModel, count_words
from wordprior.sources.models import COUNTS, load_model
from wordprior.sources.versions import Version


def published_through(version: Version) -> date:
    """Return the watermark: the last Monday whose model is final."""
    return date.fromisoformat(
        version.notes.get("published_through", date.min.isoformat())
    )


def list_effective_dates(version: Version) -> list[date]:
    """Return the dates on which a new model takes effect, in ascending order."""
    return sorted(map(date.fromisoformat, version.notes.get("mondays", {})))


def get_weekly_model(version: Version, monday: date) -> CountModel:
    """Load the model that takes effect on ``monday``, a date from :func:`list_effective_dates`."""
    version_number = version.notes["mondays"][monday.isoformat()]["version"]
    return load_model(version.spark, version.folder, version_number)


def publish_weekly_models(
    docs: DataFrame, folder: str, complete_until: date | None = None
) -> Version:
    """Publish a model for the Monday after each closed week of ``docs``, by ``loaded_at``.

    A week is closed if it ends by ``complete_until``, the date before which the input is complete.
    This defaults to the date of the newest line, which leaves that line's week open for a later
    run. Published models are immutable: a closed week can be omitted from later input, and the job
    fails if it is resubmitted with different lines.
    """
    version = Version.open(docs.sparkSession, folder)
    loaded_at = col("loaded_at")
    weekly_docs = docs.withColumn("monday", date_add(utc_week(loaded_at), WEEK.days))
    digest_expr = concat_ws(":", count("*"), bit_xor(xxhash64("line_id")))
    digests = dict(weekly_docs.groupBy("monday").agg(digest_expr).collect())
    watermark = published_through(version)
    published = version.notes.get("mondays", {})
    for monday, digest in digests.items():
        if (
            monday <= watermark
            and published.get(monday.isoformat(), {}).get("lines") != digest
        ):
            raise ValueError(f"the week before {monday} was published with other lines")

    cutoff = complete_until or max(
        (monday - WEEK for monday in digests), default=watermark
    )
    new_watermark = cutoff - cutoff.weekday() * DAY
    if new_watermark <= watermark:
        return version
    if pending_mondays := [
        monday for monday in digests if watermark < monday <= new_watermark
    ]:
        start = midnight(min(pending_mondays) - WEEK)
        end = midnight(max(pending_mondays))
        counts = count_words(
            weekly_docs.filter((loaded_at >= start) & (loaded_at < end)), ["monday"]
        )
        for monday, part in version.stage_by_date(counts, "monday").items():
            day = monday.isoformat()
            published = {
                **published,
                day: {"version": version.number + 1, "lines": digests[monday]},
            }
            version = version.commit(
                append={COUNTS: part}, mondays=published, published_through=day
            )
    return version.commit(published_through=new_watermark.isoformat())
