"""Tests for how the test corpus is partitioned during a hyperparameter sweep."""

from tests.helpers import SPORT_AND_TECH, corpus, collect_sorted_rows
from wordprior import CountModel
from wordprior.operators import tuning
from wordprior.operators.scorer import Scorer


def test_sweep_scores_documents_in_size_bounded_partitions(spark, monkeypatch):
    original_predict = Scorer.predict
    partition_counts = []

    def predict_spy(scorer, docs):
        partition_counts.append(docs.rdd.getNumPartitions())
        return original_predict(scorer, docs)

    monkeypatch.setattr(Scorer, "predict", predict_spy)
    monkeypatch.setattr(tuning, "PORTION_BYTES", 200, raising=False)
    docs = corpus(spark, [f"{n}:sport,ball goal" for n in range(40)]).coalesce(1)
    results = tuning.tune_smoothing(CountModel.fit(corpus(spark, SPORT_AND_TECH)), docs)
    assert collect_sorted_rows(results, "n_total", "n_correct") == [(40, 40)] * 6
    assert min(partition_counts) >= 8
