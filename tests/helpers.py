"""Helpers for building and inspecting small DataFrames."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordprior import parse_lines

SPORT_AND_TECH = [
    "1:sport,ball goal goal",
    "2:sport,ball team",
    "3:sport,ball win",
    "4:tech,chip code ball",
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def corpus(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse well-formed lines into a documents DataFrame with a zero-based ``line_id``."""
    return parse_lines(
        create_df(spark, enumerate(lines), "line_id bigint, value string")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
