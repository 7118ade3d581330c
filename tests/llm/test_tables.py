"""Tests that large-corpus join strategies match a plain join while shuffling fewer rows."""

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.helpers import get_query_plan
from wordprior.llm import queries
from wordprior.llm.documents import attach
from wordprior.llm.tables import split_by_bloom_filter


@pytest.fixture
def rows(spark):
    return spark.range(-5000, 5000).selectExpr(
        "int(id) AS doc_id", "string(id) AS text"
    )


@pytest.fixture
def findings(spark):
    return spark.range(-6000, 6000, 20).selectExpr("id AS doc_id", "hex(id) AS found")


def test_bloom_filter_keeps_all_matches_and_few_false_positives_without_shuffle(
    rows, findings, broadcast_limit
):
    broadcast_limit(5000)
    candidate_df, unmatched_df = split_by_bloom_filter(rows, findings, "doc_id")
    is_match = col("doc_id") % 20 == 0
    assert (
        candidate_df.filter(is_match).count() == 500
        and candidate_df.filter(~is_match).count() < 500
    )
    assert_same_rows(candidate_df.union(unmatched_df), rows)
    assert "hashpartitioning" not in get_query_plan(candidate_df) + get_query_plan(
        unmatched_df
    )


def test_bloom_filter_is_skipped_when_it_would_saturate(
    rows, findings, broadcast_limit
):
    broadcast_limit(100)
    candidate_df, unmatched_df = split_by_bloom_filter(rows, findings, "doc_id")
    assert candidate_df is rows and unmatched_df.isEmpty()


@pytest.mark.parametrize("n_bytes", [0, 1000, 1 << 20])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_attach_matches_plain_join_at_any_broadcast_threshold(
    rows, findings, broadcast_limit, how, n_bytes
):
    broadcast_limit(n_bytes)
    rows = rows.union(
        rows.filter("doc_id = 0").withColumn("doc_id", lit(None).cast("int"))
    )
    assert_same_rows(attach(rows, findings, how), rows.join(findings, "doc_id", how))


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_contamination,
        queries.line_dedup,
        queries.passage_dedup,
        queries.suffix_dedup,
    ],
)
def test_reports_do_not_depend_on_broadcast_threshold(
    spark, data_root, broadcast_limit, report
):
    warehouse = str(data_root / "sf0.001")
    baseline = report(spark, warehouse).toArrow()
    broadcast_limit(256)
    assert_same_rows(report(spark, warehouse), baseline)
