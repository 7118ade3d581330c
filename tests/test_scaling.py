"""Tests that large or skewed data gets the expected query plans and produces the same results."""

from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.comparison import assert_same_rows
from tests.helpers import corpus, create_df, get_query_plan, collect_sorted_rows
from wordprior import CountModel
from wordprior.functions.times import WEEK, is_outside_periods, utc_week
from wordprior.operators.groups import (
    MAX_COLUMN_WIDTH,
    aggregate_arrays_elementwise,
    with_cumulative_sums,
    top_n_per_group,
)
from wordprior.operators.joins import SkewedLookup, broadcast_if_small, total_bytes
from wordprior.operators.model import fit_subsets
from wordprior.plans.warehouse import Warehouse
from wordprior.workspace import ensure_min_partitions


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Warehouse(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def usual_predictions(tables):
    return tables.test_outcomes.toArrow()


@pytest.mark.parametrize("n_bytes", [0, 20_000])
def test_predictions_are_unchanged_when_model_exceeds_broadcast_limit(
    tables, usual_predictions, broadcast_limit, n_bytes
):
    broadcast_limit(n_bytes)
    scorer = tables.model.scorer()
    head = scorer.lookup.head
    assert n_bytes / 2 <= head.agg(total_bytes(head)).first()[0] <= n_bytes
    assert_same_rows(scorer.predict(tables.test_docs), usual_predictions)


def test_partitioning_does_not_change_predictions(tables, usual_predictions):
    model = CountModel.fit(tables.train_docs.repartition(7))
    assert_same_rows(model.predict(tables.test_docs.repartition(5)), usual_predictions)


def test_tokens_are_aggregated_before_shuffle_without_python_udfs(tables):
    plan = get_query_plan(tables.scorer.predict(tables.test_docs.drop("label")))
    token_stage = plan[plan.index("partial_sum") : plan.index("Generate explode")]
    assert "BroadcastHashJoin" in token_stage and "Exchange" not in token_stage
    assert "ReadSchema: struct<value:string>" in plan
    assert not any(
        node in plan for node in ("Python", "NestedLoop", "Cartesian", "Window")
    )


def test_skewed_lookup_head_contains_most_frequent_keys(spark, broadcast_limit):
    broadcast_limit(100)
    df = spark.range(10).select("id", F.pow(2, "id").alias("frequency"))
    lookup = SkewedLookup.build(df, ["id"])
    assert collect_sorted_rows(lookup.head) == [(6,), (7,), (8,), (9,)]
    assert lookup.join(spark.range(12)).count() == 10
    assert lookup.join(spark.range(12), "left").count() == 12
    assert collect_sorted_rows(
        lookup.not_in_tail(lookup.not_in_head(spark.range(12)))
    ) == [(10,), (11,)]


def test_hot_key_at_scoring_time_triggers_skew_join(spark, settings, broadcast_limit):
    broadcast_limit(0)
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    model = CountModel.fit(corpus(spark, ["1:a,rare", "2:b,other"]))
    docs = spark.range(0, 20000, 1, 8).selectExpr(
        "id AS doc_id", "repeat('rare ', 10) AS text"
    )
    predictions = model.predict(docs)
    assert {row.predicted for row in predictions.collect()} == {"a"}
    assert "skew=true" in get_query_plan(predictions)


def test_only_tables_within_size_limit_are_broadcast(spark, broadcast_limit):
    broadcast_limit(1000)
    for n_rows, expect_broadcast in [(10, True), (1000, False)]:
        joined_df = spark.range(5).join(broadcast_if_small(spark.range(n_rows)), "id")
        assert ("BroadcastExchange" in get_query_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == 5


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    assert "Exchange" not in get_query_plan(
        ensure_min_partitions(spark.range(0, 100, 1, 64))
    )
    assert "Exchange" in get_query_plan(
        ensure_min_partitions(spark.range(0, 100, 1, 1))
    )


def test_completed_weeks_filter_is_pushed_down_to_scan(tables):
    completed_weeks = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 2, 3)]
    docs = tables.train_docs
    loaded_at = col("loaded_at")
    pending_df = docs.filter(is_outside_periods(loaded_at, completed_weeks, WEEK))
    assert get_query_plan(pending_df, "formatted").count("Or(LessThan(loaded_at") == 2
    assert_same_rows(
        pending_df, docs.filter(~utc_week(loaded_at).isin(completed_weeks))
    )


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [desc("id")], 2)
    assert collect_sorted_rows(top_df, "id", "place") == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]
    assert "WindowGroupLimit" in get_query_plan(top_df).split("Exchange")[-1]


def test_cumulative_sums_carry_across_buckets(spark):
    positions = range(-20, 20, 3)
    rows = [(group, pos, pos * pos) for group in "ab" for pos in positions]
    df = create_df(spark, rows, "group string, at int, n int")
    result = with_cumulative_sums(df, ["group"], col("at"), 7, ["n"]).orderBy(
        "group", "at"
    )
    assert [row.n_so_far for row in result.collect()] == 2 * [
        *accumulate(pos * pos for pos in positions)
    ]


@pytest.mark.parametrize("width", [3, MAX_COLUMN_WIDTH + 1])
def test_elementwise_aggregation_supports_any_array_width(spark, width):
    values = [float(i) for i in range(width)]
    rows = [(1, "y", values), (1, "x", values[::-1]), (2, "z", [5.0])]
    df = create_df(spark, rows, "id int, tag string, values array<double>")
    result = aggregate_arrays_elementwise(
        df, ["id"], "values", "sum", width, smallest=["tag"]
    )
    assert collect_sorted_rows(result) == [
        (1, "x", [width - 1.0] * width),
        (2, "z", [5.0]),
    ]


@pytest.mark.parametrize("n_classes", [MAX_COLUMN_WIDTH, MAX_COLUMN_WIDTH + 1, 500])
def test_predict_supports_any_number_of_classes(spark, n_classes):
    docs = spark.range(n_classes).selectExpr(
        "id AS doc_id", "string(id) AS label", "concat('common own', id) AS text"
    )
    predictions = CountModel.fit(docs).predict(docs.union(docs))
    assert predictions.filter("label = predicted").count() == n_classes


def test_predict_works_when_classes_exceed_broadcast_limit(spark, broadcast_limit):
    broadcast_limit(1000)
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "string(id) AS label", "string(id) AS text"
    )
    predictions = CountModel.fit(docs).predict(docs)
    assert "Subquery" not in get_query_plan(predictions)
    assert predictions.filter("label = predicted").count() == 300


def test_broadcast_misses_are_aggregated_before_shuffle_by_word(
    spark, broadcast_limit, monkeypatch
):
    broadcast_limit(0)
    scorer = CountModel.fit(corpus(spark, ["1:a,rare", "2:b,other"])).scorer()
    probe_dfs = []
    df_class = type(scorer.lookup.tail)
    original_join = df_class.join

    def join_spy(df, other, *args):
        probe_dfs.extend([df] if other is scorer.lookup.tail else [])
        return original_join(df, other, *args)

    monkeypatch.setattr(df_class, "join", join_spy)
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('rare  new ', 50 + int(id)) AS text"
    )
    plan = get_query_plan(scorer.predict(docs))
    assert plan.count("split(") == 1 and "hashpartitioning(word" in plan
    [shuffled_df] = probe_dfs
    tokens = shuffled_df.filter("word NOT LIKE ' %'")
    assert collect_sorted_rows(tokens, "word", "value") == [("new", 50), ("rare", 50)]


def test_subset_models_share_tokenization_and_lookup(tables):
    folds = {fold: col("line_id") % 5 != fold for fold in range(5)}
    scorer, _ = fit_subsets(tables.train_docs, "fold", folds)
    heads = tables.scorer.lookup.head, scorer.lookup.head
    single_model_bytes, five_fold_bytes = (
        head.agg(total_bytes(head)).first()[0] for head in heads
    )
    assert five_fold_bytes < 2 * single_model_bytes
    assert get_query_plan(scorer.predict(tables.test_docs)).count("split(") == 1


def test_many_class_sums_are_shuffled_once_when_model_exceeds_broadcast_limit(
    spark, broadcast_limit
):
    broadcast_limit(3000)
    docs = corpus(spark, [f"{n}:{n % 12},common own{n}" for n in range(120)])
    scorer = CountModel.fit(docs).scorer()
    predictions = scorer.predict(docs)
    assert scorer.lookup.tail is not None
    assert (
        sum("partial_sum" in line for line in get_query_plan(predictions).splitlines())
        == 1
    )
    assert predictions.filter("label = predicted").count() == 120
