"""Per-group totals, rankings and cumulative sums that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from wordprior.functions.arrays import explode_literals
from wordprior.workspace import materialize

# Arrays up to this length are aggregated with one column per element, using code generation.
MAX_COLUMN_WIDTH = 62


def with_totals(df: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Add aggregates over each ``by`` group, or over the whole DataFrame, to every row.

    Intended for data that is already aggregated, such as one row per class.
    """
    if by:
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
    return df.withColumns(
        {name: df.agg(total).scalar() for name, total in totals.items()}
    )


def fill_missing_counts(
    counts: DataFrame, key_column: str, values: Iterable
) -> DataFrame:
    """Add a row of zero counts for each of the ``values`` missing from ``key_column``."""
    count_columns = [name for name in counts.columns if name != key_column]
    zero_counts = counts.sparkSession.range(1, numPartitions=1).select(
        explode_literals(values).alias(key_column),
        *(lit(0).alias(name) for name in count_columns),
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(key_column)
        .agg(*sum_columns(*count_columns))
    )


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in ``place``.

    Spark plans this as a window group limit: each task keeps its own top ``n`` before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_cumulative_sums(
    df: DataFrame,
    by: Sequence[str],
    position: Column,
    bucket_width: float,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_so_far``, the group's cumulative sum up to and including each ``position``.

    ``df`` must be pre-aggregated to a few rows per group and position, and have no nulls in
    ``by``. Each group is split into buckets of ``bucket_width`` that are summed in parallel, and
    only the bucket totals go through a window over the whole group.
    """
    bucket_keys = [*by, "stretch"]
    bucketed_df = materialize(df.withColumn("stretch", floor(position / bucket_width)))
    group_window = Window.partitionBy(*by).orderBy("stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(position)
    output_columns = {f"{column}_so_far": col(column) for column in value_columns}

    preceding_sums = {
        name: F.sum(value).over(group_window) - value
        for name, value in output_columns.items()
    }
    offsets = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*sum_columns(*value_columns))
        .withColumns(preceding_sums)
        .drop(*value_columns)
    )
    cumulative_sums = {
        name: col(name) + F.sum(value).over(bucket_window)
        for name, value in output_columns.items()
    }
    return (
        bucketed_df.join(offsets, bucket_keys)
        .withColumns(cumulative_sums)
        .drop("stretch")
    )


def aggregate_arrays_elementwise(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    agg_func: str,
    width: int,
    smallest: Sequence[str] = (),
    factor: str = "",
) -> DataFrame:
    """Aggregate each group's arrays element-wise with a SQL ``agg_func`` such as ``max``.

    Arrays have at most ``width`` elements and the same length within a group. Columns listed in
    ``smallest`` are aggregated with ``min``. Each element is first multiplied by the optional SQL
    expression ``factor``, in which ``{0}`` is the element's index. The plans for both narrow and
    wide arrays use map-side aggregation.
    """
    factor_prefix = f"{factor} * " if factor else ""
    min_aggs = [F.min(name).alias(name) for name in smallest]
    if width <= MAX_COLUMN_WIDTH:
        element_template = f"{agg_func}({factor_prefix}get({column}, {{0}}))"
        elements_sql = ", ".join(map(element_template.format, range(max(width, 1))))
        array_agg = expr(f"slice(array({elements_sql}), 1, max(size({column})))")
        return df.groupBy(*by).agg(*min_aggs, array_agg.alias(column))
    return (
        df.select("*", posexplode(column).alias("slot", "element"))
        .groupBy(*by, "slot")
        .agg(
            *min_aggs,
            expr(f"{agg_func}({factor_prefix}element)".format("slot")).alias("element"),
        )
        .groupBy(*by)
        .agg(*min_aggs, collect_in_slot_order("element").alias(column))
    )


def collect_in_slot_order(column: str) -> Column:
    """Collect ``column`` into an array ordered by ``slot``, given one row per group and slot."""
    return sort_array(collect_list(struct("slot", column)))[column]
