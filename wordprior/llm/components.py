"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from wordprior.llm.tables import join_salted, scratch_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges between ``a`` and ``b``.

    The root is the smallest node and has no row of its own. No step increases the edge count,
    neighbours are only aggregated to their minimum, and joins on high-degree nodes are salted, so
    no task has to collect a whole component. Iteration stops when every component is a star, after
    a number of steps roughly logarithmic in the longest path. Each step writes a table because a
    checkpoint would retain Spark's size estimate, which these joins multiply.
    """
    edges = scratch_table(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = scratch_table(step(edges), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.select(explode(array("root", "node")).alias("end"), "root")
        .groupBy("end")
        .agg(
            F.min("root").alias("smallest"),
            count_if(col("end") == col("root")).alias("n_rows"),
        )
        .filter(col("n_rows") > 0)
        .withColumnRenamed("end", "root")
    )
    return join_salted(edges, min_neighbours, "root").select(
        "node", col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("smallest"), count("*").alias("n_rows")
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        join_salted(edges, min_neighbours, "node")
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0
