"""Continuous training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordprior.operators.corpus import find_malformed_lines, parse_lines
from wordprior.operators.model import count_words
from wordprior.sources.models import COUNTS
from wordprior.sources.versions import Changes, Table, Version
from wordprior.streaming.sink import start_append_stream

QUARANTINE = Table("quarantine", "value string, reason string")


def train_stream(
    lines: DataFrame, model_folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally train a stored model on a stream of corpus lines.

    The model can be loaded after any micro-batch. Malformed lines go to the ``QUARANTINE`` table.
    """

    def process_batch(batch: DataFrame, _: Version) -> Changes:
        counts = count_words(parse_lines(batch, strict=False))
        return {COUNTS: counts, QUARANTINE: find_malformed_lines(batch)}

    return start_append_stream(lines, model_folder, process_batch, every)
