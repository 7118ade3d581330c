"""Versioned folders of Parquet tables with atomic multi-table commits.

A job writes new Parquet *parts* under ``<folder>/parts``, then commits a manifest,
``<folder>/versions/<n>.json``, listing each table's parts and the job's metadata (``notes``), such
as completed batches. Readers see only what the latest manifest lists, so a failed job has no
visible effect and a retry cannot double-count. Files are never overwritten or deleted, and old
versions remain readable. Each folder supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wordprior.sources.files import MetadataFolder
from wordprior.workspace import run_concurrently

# Tiered compaction: this many parts of one generation are compacted into one part of the next.
# This keeps the part count and write amplification low no matter how many batches are appended.
PARTS_PER_COMPACTION = 16

_DAY = "stored_day"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a versioned folder.

    ``columns`` is the DDL schema used until the first commit. ``merge`` combines rows that share
    a key across parts into a single row; it must be safe to reapply to its own output.
    ``by_day`` names a date column to partition by, which enables partition pruning on read.
    """

    name: str
    columns: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    by_day: str | None = None


@dataclass(frozen=True)
class Part:
    """Staged data that has been written but not yet committed."""

    path: str
    schema: StructType
    days: Sequence[date] | None = None

    def listing(self, generation: int) -> dict:
        """Return the manifest entry for this part."""
        days = (
            {}
            if self.days is None
            else {"days": [day.isoformat() for day in self.days]}
        )
        return {"path": self.path, "generation": generation, **days}


Changes = Mapping[Table, DataFrame | Part]


@dataclass(frozen=True)
class Version:
    """A snapshot of a versioned folder. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    folder: str
    number: int = 0
    tables: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, number: int | None = None
    ) -> Version:
        """Open the given version of a folder, defaulting to the latest."""
        commit_log = _open_commit_log(spark, folder)
        number = _find_latest_version_number(commit_log) if number is None else number
        if number == 0:
            return cls(spark, folder)
        if not commit_log.exists(_version_file_name(number)):
            raise FileNotFoundError(f"{folder} has no version {number}")
        return cls(
            spark,
            folder,
            number,
            **json.loads(commit_log.read(_version_file_name(number))),
        )

    def requiring(self, table: Table) -> Version:
        """Check that the table has been committed, even if empty, and return this version."""
        if table.name not in self.tables:
            raise FileNotFoundError(
                f"{self.folder} holds no completely written {table.name}"
            )
        return self

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``days``. An uncommitted table reads as empty."""
        if table.name not in self.tables:
            return self._read_parts(table, StructType.fromDDL(table.columns), [])
        entry = self.tables[table.name]
        return self._read_parts(
            table, StructType.fromJson(entry["schema"]), entry["parts"], days
        )

    def days(self, table: Table) -> set[date]:
        """Return the partition dates of a date-partitioned table."""
        parts = self.tables.get(table.name, {}).get("parts", [])
        return {date.fromisoformat(day) for part in parts for day in part["days"]}

    def stage(self, rows: DataFrame, by_day: str | None = None) -> Part:
        """Stage rows for a later :meth:`commit`, partitioned by ``by_day`` if given."""
        if by_day:
            return self._stage_days(rows.hint("rebalance", by_day), by_day)
        path = f"parts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{path}")
        return Part(path, rows.schema)

    def stage_by_date(self, rows: DataFrame, date_col: str) -> dict[date, Part]:
        """Stage one part per value of ``date_col`` in a single pass and return them in date order."""
        staged = self._stage_days(rows, date_col)
        schema = rows.drop(date_col).schema
        return {day: Part(f"{staged.path}/{_DAY}={day}", schema) for day in staged.days}

    def commit(
        self, replace: Changes | None = None, append: Changes | None = None, **notes
    ) -> Version:
        """Commit the next version, atomically replacing or appending to tables and updating notes.

        Fails if another commit has been made since this version was opened.
        """
        replace = replace or {}
        changes = {**replace, **(append or {})}

        def build_table_entry(table: Table) -> tuple[str, dict]:
            change = changes[table]
            part = (
                change if isinstance(change, Part) else self.stage(change, table.by_day)
            )
            previous_entry = None if table in replace else self.tables.get(table.name)
            return table.name, self._with_part(table, previous_entry, part)

        manifest = {
            "tables": {
                **self.tables,
                **dict(run_concurrently(self.spark, build_table_entry, changes)),
            },
            "notes": {**self.notes, **notes},
        }
        _open_commit_log(self.spark, self.folder).create(
            _version_file_name(self.number + 1), json.dumps(manifest)
        )
        return Version(self.spark, self.folder, self.number + 1, **manifest)

    def _stage_days(self, rows: DataFrame, date_col: str) -> Part:
        path = f"parts/{uuid.uuid4().hex}"
        target_path = f"{self.folder}/{path}"
        rows.withColumn(_DAY, col(date_col)).write.partitionBy(_DAY).parquet(
            target_path
        )
        names = MetadataFolder(self.spark, target_path).names()
        days = [
            name.removeprefix(f"{_DAY}=") for name in names if name.startswith(_DAY)
        ]
        return Part(path, rows.schema, [date.fromisoformat(day) for day in days])

    def _with_part(self, table: Table, entry: dict | None, part: Part) -> dict:
        table_schema = StructType.fromJson(entry["schema"]) if entry else StructType()
        for column in part.schema:
            if column.name not in table_schema.names:
                table_schema.add(column)
            elif (
                column.dataType.simpleString()
                != table_schema[column.name].dataType.simpleString()
            ):
                raise TypeError(
                    f"{table.name}.{column.name} is stored with another type"
                )

        parts = [*(entry["parts"] if entry else []), part.listing(0)]
        while True:
            generation = parts[-1]["generation"]
            candidates = [
                part_entry
                for part_entry in parts
                if part_entry["generation"] == generation
            ]
            if len(candidates) < PARTS_PER_COMPACTION:
                return {"schema": table_schema.jsonValue(), "parts": parts}
            compacted = self.stage(
                self._read_parts(table, table_schema, candidates), table.by_day
            )
            parts[-len(candidates) :] = [compacted.listing(generation + 1)]

    def _read_parts(
        self,
        table: Table,
        schema: StructType,
        parts: Sequence[dict],
        days: Collection[date] | None = None,
    ) -> DataFrame:
        paths = [part["path"] for part in parts if "days" not in part] + [
            f"{part['path']}/{_DAY}={day}"
            for part in parts
            for day in part.get("days", [])
            if days is None or date.fromisoformat(day) in days
        ]
        if not paths:
            null_struct = lit(None).cast(schema.toNullable())
            return (
                self.spark.range(1)
                .select(null_struct.alias("row"))
                .select("row.*")
                .limit(0)
            )
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )
        return table.merge(rows) if table.merge and len(parts) > 1 else rows


def get_version_files_glob(folder: str) -> str:
    """Return a glob pattern matching the folder's manifest files, one per commit."""
    return f"{folder}/versions/*.json"


def _open_commit_log(spark: SparkSession, folder: str) -> MetadataFolder:
    return MetadataFolder(spark, f"{folder}/versions")


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _find_latest_version_number(commit_log: MetadataFolder) -> int:
    """Binary-search the contiguous version numbers for the latest, to avoid listing a long log."""
    low, high = 0, 1
    while commit_log.exists(_version_file_name(high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high) if commit_log.exists(_version_file_name(mid)) else (low, mid)
        )
    return low
