"""Helpers for comparing a plan's result with its reference SQL."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wordprior.plans import get_all_plans

PLANS = get_all_plans()

# These columns are rounded to six decimals, so summation order can change the last digit by one.
ROUNDED = {"margin", "threshold", "probability", "expected_cost", "weight"}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a plan, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
    )


EXACT_PLANS = [name for name in PLANS if get_reference_sql(name)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def compute_expected_rows(name: str, data_dir: str) -> pa.Table:
    return run_sql(get_reference_sql(name), data_dir)


def _normalize_table(table: pa.Table) -> pa.Table:
    schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    result, expected = (
        _normalize_table(table if isinstance(table, pa.Table) else table.toArrow())
        for table in (result, expected)
    )
    assert (
        result.schema == expected.schema
    ), f"{result.schema}\nis not\n{expected.schema}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows, not {expected.num_rows}"
    for name in result.column_names:
        if pa.types.is_floating(result[name].type):
            assert (
                result[name].is_null().equals(expected[name].is_null())
            ), f"nulls in {name}"
            atol = 1.1e-6 if name in ROUNDED else 1e-12
            np.testing.assert_allclose(
                result[name], expected[name], 1e-9, atol, err_msg=name
            )
        else:
            assert result[name].equals(expected[name]), f"{name} differs"


def assert_matches_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    try:
        assert_same_rows(
            PLANS[name](spark, data_dir), compute_expected_rows(name, data_dir)
        )
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise
