"""Tests for materialization and shuffle behaviour in semi-supervised training."""

import pytest

from tests.helpers import corpus, collect_sorted_rows
from wordprior import CountModel
from wordprior.operators import semi_supervised


@pytest.fixture(scope="module")
def start(spark):
    return CountModel.fit(corpus(spark, ["1:a,x elsewhere", "2:b,y"]))


@pytest.fixture(scope="module")
def unlabelled(spark):
    return corpus(
        spark, [f"{n}:,new own{n}" + f" {'xy'[n % 2]}" * 20 for n in range(10)]
    )


def test_soft_training_does_not_materialize_model_per_iteration(
    start, unlabelled, stored_tables
):
    model = semi_supervised.soft_train(start, unlabelled, n_iterations=4)
    assert sum("freq" in columns for columns in stored_tables) <= 2
    counts = collect_sorted_rows(
        model.words.filter("word IN ('new', 'elsewhere')"), "word", "label", "freq"
    )
    expected_freq = pytest.approx(5)
    assert counts == [
        ("elsewhere", "a", 1),
        ("new", "a", expected_freq),
        ("new", "b", expected_freq),
    ]


def test_self_training_shuffles_labelled_counts_once(start, unlabelled, monkeypatch):
    monkeypatch.setattr(
        CountModel, "plus", lambda *_: pytest.fail("all counts were regrouped")
    )
    model, _ = semi_supervised.self_train(start, unlabelled, n_iterations=2)[-1]
    counts = collect_sorted_rows(
        model.words.filter("word NOT LIKE 'own%'"), "word", "label", "freq"
    )
    updated_counts = [("new", "a", 5), ("new", "b", 5), ("x", "a", 6), ("y", "b", 6)]
    assert counts == [("elsewhere", "a", 1), *updated_counts]
    assert collect_sorted_rows(model.classes, "label", "n_docs") == [("a", 6), ("b", 6)]
    assert dict(model.counts.dtypes)["freq"] == "bigint"
