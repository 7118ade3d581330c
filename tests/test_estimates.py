"""Test plans with no SQL equivalent against brute force, error bounds and held-out accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import warehouses
from tests.comparison import PLANS, assert_same_rows, compute_expected_rows, run_sql
from tests.helpers import corpus, create_df, collect_sorted_rows
from wordprior.operators.bootstrap import metric_intervals
from wordprior.operators.calibration import (
    MAX_TEMPERATURE,
    MIN_TEMPERATURE,
    fit_temperature,
)
from wordprior.operators.clustering import Clusters
from wordprior.operators.sketches import find_frequent_words, estimate_vocabulary_sizes
from wordprior.operators.variants import count_hashed_features
from wordprior.plans.common_sql import (
    DELIVERIES,
    INCOMING_SCORES,
    LATEST_TEXTS,
    MODEL,
    TEST_DOCS,
    TEST_SCORES,
    TRAIN_DOCS,
    LATEST_LABELS,
    build_scoring_sql,
    trained,
)


@pytest.fixture(scope="module", params=["regular", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "regular":
        return str(data_root / "sf0.01")
    return warehouses.write_warehouse(
        tmp_path_factory.mktemp("awkward"), warehouses.awkward(n=600)
    )


@pytest.fixture(scope="module")
def count_model(data_dir):
    return (
        compute_expected_rows("train_and_predict", data_dir)
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def collect_predictions(plan_name, spark, data_dir):
    return PLANS[plan_name](spark, data_dir).toPandas().set_index("doc_id").sort_index()


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {MODEL}
              SELECT label, count(DISTINCT word) AS n FROM base_pairs GROUP BY ROLLUP (label)"""
    exact_sizes = {row["label"]: row["n"] for row in run_sql(sql, data_dir).to_pylist()}
    result = PLANS["approx_vocabulary_sizes"](spark, data_dir).collect()
    assert {row.label: row.n_distinct for row in result} == pytest.approx(
        exact_sizes, rel=0.05
    )
    line_counts = {row.label: row.n_lines for row in result}
    assert 2 * line_counts[None] == sum(line_counts.values())


def test_class_without_words_has_zero_vocabulary_size(spark):
    sizes = estimate_vocabulary_sizes(corpus(spark, ["1:, ", "2:a,x y x", "3:b,y"]))
    assert set(collect_sorted_rows(sizes)) == {
        ("", 1, 0),
        ("a", 1, 2),
        ("b", 1, 1),
        (None, 3, 2),
    }


def test_frequent_words_are_exact_with_few_buckets(awkward):
    expected = compute_expected_rows("approx_frequent_words", awkward.folder)
    assert_same_rows(find_frequent_words(awkward.train_docs, n_buckets=2), expected)


def test_margin_quantile_rank_error_is_within_one_percent(spark, data_dir):
    margins = defaultdict(list)
    sql = f"WITH {INCOMING_SCORES} SELECT predicted, margin FROM delivered_ids"
    for row in run_sql(sql, data_dir).to_pylist():
        margins[row["predicted"]].append(row["margin"])
    result = PLANS["approx_margin_quantiles"](spark, data_dir).collect()
    assert len(result) == 5 * len(margins)
    for row in result:
        ranks = 1 + np.flatnonzero(
            np.abs(np.sort(margins[row.predicted]) - row.margin) < 2e-6
        )
        assert row.n_docs == len(margins[row.predicted])
        assert np.abs(ranks - row.n_docs * row.pct / 100).min() <= row.n_docs / 100 + 1


def test_hashed_features_count_each_document_once_per_bucket(spark):
    counts = count_hashed_features(
        corpus(spark, ["1:a,x y z", "2:a,x", "3:a,"]), n_buckets=1
    )
    assert set(collect_sorted_rows(counts, "bucket", "freq")) == {(0, 2), (None, 3)}


def test_documents_of_unseen_classes_have_higher_novelty_scores(spark, data_root):
    scored = PLANS["detect_untrained_topics"](
        spark, str(data_root / "sf0.01")
    ).toPandas()
    seen_novelty, unseen_novelty = (
        group.novelty.to_numpy() for _, group in scored.dropna().groupby("untrained")
    )
    assert scored.doc_id.is_unique and scored.novelty.isna().any()
    assert (
        len(unseen_novelty) >= 15
        and (unseen_novelty[:, None] > seen_novelty).mean() > 0.9
    )


def test_bootstrap_intervals_match_document_resampling(spark, data_dir, count_model):
    class_labels = compute_expected_rows("class_priors", data_dir)["label"].to_pylist()
    y_true = count_model.label.to_numpy()[:, None] == class_labels
    y_pred = count_model.predicted.to_numpy()[:, None] == class_labels

    def compute_metrics(indices):
        true_positives = (y_true[indices] & y_pred[indices]).sum(axis=0)
        f1_denom = y_true[indices].sum(axis=0) + y_pred[indices].sum(axis=0)
        return true_positives.sum() / len(indices), np.mean(
            2 * true_positives[f1_denom > 0] / f1_denom[f1_denom > 0]
        )

    n = len(count_model)
    rng = np.random.default_rng(1)
    resampled = np.array(
        [compute_metrics(rng.integers(n, size=n)) for _ in range(3000)]
    ).T
    result = (
        PLANS["bootstrap_metric_intervals"](spark, data_dir).orderBy("metric").collect()
    )
    assert [row.metric for row in result] == ["accuracy", "macro_f1"]
    for row, exact, values in zip(result, compute_metrics(np.arange(n)), resampled):
        assert row.estimate == pytest.approx(exact)
        assert np.percentile(values, 1) <= row.low <= np.percentile(values, 5)
        assert np.percentile(values, 95) <= row.high <= np.percentile(values, 99)


def test_bootstrap_intervals_do_not_depend_on_partitioning(awkward):
    outcomes = awkward.test_outcomes
    classes = awkward.model.classes
    first, second = (metric_intervals(outcomes.repartition(n), classes) for n in (1, 5))
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_fitted_temperature_minimizes_log_loss(spark, data_dir):
    sql = f"""WITH {TEST_SCORES}
              SELECT list(score) AS scores, max(score) FILTER (truth = label) AS own
              FROM tested_ranks GROUP BY doc_id HAVING own IS NOT NULL"""
    table = run_sql(sql, data_dir).to_pydict()
    score_diffs = np.array(table["scores"]) - np.array(table["own"])[:, None]

    def log_loss(temperature):
        return np.logaddexp.reduce(score_diffs / temperature, axis=1).mean()

    fitted = PLANS["temperature_calibration"](spark, data_dir).first()
    assert fitted.n_docs == len(score_diffs)
    assert fitted.loss_before == pytest.approx(log_loss(1), rel=1e-9)
    assert fitted.loss_after == pytest.approx(log_loss(fitted.temperature), rel=1e-9)
    perturbed_losses = [
        log_loss(fitted.temperature * factor) for factor in (1 - 1e-6, 1 + 1e-6)
    ]
    assert log_loss(fitted.temperature) < min(perturbed_losses)


def test_active_model_is_served_with_its_fitted_temperature(spark, data_dir):
    versions = compute_expected_rows("retrain_with_feedback", data_dir).to_pylist()
    [active_model] = [version["model"] for version in versions if version["active"]]
    model_ctes = f"""{TRAIN_DOCS}, {LATEST_TEXTS}, {LATEST_LABELS},
        training AS (
            SELECT label, text FROM train_docs
            UNION ALL SELECT truths.label, text FROM latest_texts JOIN truths USING (doc_id)
            WHERE '{active_model}' = 'candidate' AND truths.label IN (SELECT label FROM train_docs)),
        {trained("active", "training")}"""
    predictions = PLANS["classify_with_active_model"](spark, data_dir).toArrow()
    temperature = predictions["temperature"][0].as_py()

    predictions_sql = f"""WITH {model_ctes}, {DELIVERIES}, {build_scoring_sql("served", "active", "deliveries")}
        SELECT doc_id, '{active_model}' AS model, {temperature}::DOUBLE AS temperature,
               arg_min(label, place) AS predicted,
               1 / sum(exp((score - top[1]) / {temperature})) AS confidence
        FROM served_ranks GROUP BY doc_id"""
    assert_same_rows(predictions, run_sql(predictions_sql, data_dir))

    test_scores_sql = f"""WITH {model_ctes}, {TEST_DOCS}, {build_scoring_sql("tested", "active")}
        SELECT list(score) AS scores, max(score) FILTER (truth = label) AS own
        FROM tested_ranks GROUP BY doc_id HAVING own IS NOT NULL"""
    table = run_sql(test_scores_sql, data_dir).to_pydict()
    score_diffs = np.array(table["scores"]) - np.array(table["own"])[:, None]
    lower_temp_loss, fitted_loss, higher_temp_loss = (
        np.logaddexp.reduce(score_diffs / (temperature * factor), axis=1).mean()
        for factor in (0.999, 1, 1.001)
    )
    assert fitted_loss < min(lower_temp_loss, higher_temp_loss)


@pytest.mark.parametrize(
    ("scores", "temperature"),
    [
        ([-1.0, -2.0], MIN_TEMPERATURE),
        ([-1.0, -1e7], MIN_TEMPERATURE),
        ([-1e7, -1.0], MAX_TEMPERATURE),
        ([-3.0, -3.0], 1.0),
    ],
)
def test_fitted_temperature_stays_within_bounds(spark, scores, temperature):
    schema = "label string, classes array<struct<label: string>>, scores array<double>"
    fitted = fit_temperature(
        create_df(spark, [("a", [("a",), ("b",)], scores)], schema)
    )
    assert fitted.temperature == temperature
    assert np.isfinite(fitted.loss_before) and fitted.loss_after <= fitted.loss_before


def test_cluster_purity_exceeds_fifty_percent(spark, data_root):
    labeled_rows = (
        PLANS["discover_classes"](spark, str(data_root / "sf0.01")).dropna().collect()
    )
    counts_by_cluster = defaultdict(Counter)
    for row in labeled_rows:
        counts_by_cluster[row.cluster][row.label] += 1
    assert set(counts_by_cluster) <= set(range(20))
    assert (
        sum(max(label_counts.values()) for label_counts in counts_by_cluster.values())
        / len(labeled_rows)
        > 0.5
    )


def test_clusters_depend_only_on_distinct_texts(spark):
    texts = ["", " \t\f", "\x0b", *(f"w{i % 3} v{i % 3} u{i}" for i in range(12))]
    docs = create_df(spark, enumerate(texts), "doc_id int, text string")
    duplicated_docs = docs.union(
        docs.withColumn("doc_id", col("doc_id") + 100)
    ).repartition(5)
    baseline, with_duplicates = (
        dict(Clusters.fit(df, n_clusters=3).assign(df).collect())
        for df in (docs, duplicated_docs)
    )
    assert {doc_id for doc_id, cluster in baseline.items() if cluster is None} == {0, 1}
    assert with_duplicates == {
        **baseline,
        **{doc_id + 100: cluster for doc_id, cluster in baseline.items()},
    }


@pytest.fixture(scope="module")
def barren_dirs(tmp_path_factory):
    builders = [
        warehouses.untrained,
        warehouses.nothing_to_classify,
        warehouses.one_wordless_line,
    ]
    return [
        warehouses.write_warehouse(tmp_path_factory.mktemp(b.__name__), b())
        for b in builders
    ]
