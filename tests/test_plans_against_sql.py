"""Compare each SQL-expressible plan with its reference query on shared and edge-case datasets."""

import pytest

from tests import warehouses
from tests.comparison import EXACT_PLANS, assert_matches_sql
from wordprior.workspace import run_concurrently


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    builders = [
        warehouses.awkward,
        warehouses.untrained,
        warehouses.nothing_to_classify,
        warehouses.one_wordless_line,
    ]
    edge_case_dirs = [
        warehouses.write_warehouse(tmp_path_factory.mktemp(b.__name__), b())
        for b in builders
    ]
    return [str(data_root / "sf0.001"), *edge_case_dirs]


@pytest.fixture(scope="module")
def many_classes(tmp_path_factory):
    tables = warehouses.awkward(seed=1, labels=[f"class {i}" for i in range(70)], n=150)
    return warehouses.write_warehouse(tmp_path_factory.mktemp("many_classes"), tables)


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_sql(spark, data_dirs, name):
    run_concurrently(
        spark, lambda data_dir: assert_matches_sql(spark, name, data_dir), data_dirs
    )


@pytest.mark.parametrize(
    "name",
    [
        "apply_line_corrections",
        "approx_frequent_words",
        "class_mix_estimation",
        "class_similarity",
        "cross_validation",
        "daily_drift_report",
        "explain_predictions",
        "learning_curve",
        "leave_one_out_predictions",
        "per_source_predictions",
        "stream_unknown_words",
        "top_classes",
        "top_k_accuracy",
    ],
)
def test_plan_matches_sql_with_many_classes_and_low_broadcast_limit(
    spark, many_classes, broadcast_limit, name
):
    broadcast_limit(6000)
    assert_matches_sql(spark, name, many_classes)
