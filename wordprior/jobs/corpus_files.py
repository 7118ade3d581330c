"""Jobs that ingest corpus files into tables and export tables as corpus files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordprior.functions.lines import is_serializable_label, format_line
from wordprior.operators.corpus import (
    get_annotated_documents,
    find_malformed_lines,
    parse_lines,
    union_with_key,
)
from wordprior.sources.text_files import Paths, read_lines, write_lines
from wordprior.sources.versions import Table, Version
from wordprior.workspace import materialize

DOCUMENTS = Table(
    "documents", "corpus string, doc_id string, label string, text string"
)
QUARANTINE = Table("quarantine", "corpus string, value string, reason string")


def ingest(
    spark: SparkSession,
    corpora: Mapping[str, Paths],
    output_path: str,
    strict: bool = False,
) -> Version:
    """Load named corpora into ``DOCUMENTS``, and their malformed lines into ``QUARANTINE``.

    Both tables are replaced in one commit, so reruns are idempotent. With ``strict``, a
    malformed line fails the job and leaves the output unchanged.
    """
    lines = union_with_key(
        {name: read_lines(spark, paths) for name, paths in corpora.items()}, "corpus"
    )
    tables = {
        DOCUMENTS: parse_lines(lines, strict),
        QUARANTINE: find_malformed_lines(lines),
    }
    return Version.open(spark, output_path).commit(replace=tables)


def export(deliveries: DataFrame, annotations: DataFrame, output_path: str) -> str:
    """Write the labelled deliveries as corpus files and return the folder containing them.

    Documents whose label cannot be serialised are listed in ``<output_path>/rejected``.
    """
    docs = materialize(get_annotated_documents(deliveries, annotations))
    is_serializable = is_serializable_label(col("label"))
    line = format_line(col("doc_id"), col("label"), col("text"))
    write_lines(
        docs.filter(is_serializable).select(line.alias("value")), f"{output_path}/lines"
    )
    docs.filter(~is_serializable).select("doc_id", "label").write.parquet(
        f"{output_path}/rejected"
    )
    return f"{output_path}/lines"
