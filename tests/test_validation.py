"""Tests for leave-one-out scoring."""

from math import log

import pytest

from tests.helpers import corpus, collect_sorted_rows
from wordprior.operators import validation
from wordprior.operators.scorer import Scorer


def test_leave_one_out_scores_one_row_per_line_and_omits_singleton_words_from_lookup(
    spark, monkeypatch
):
    original_score_rows, calls = Scorer.score_rows, []

    def score_rows_spy(scorer, docs):
        calls.append((scorer.lookup.head, original_score_rows(scorer, docs)))
        return calls[-1][1]

    monkeypatch.setattr(Scorer, "score_rows", score_rows_spy)
    docs = corpus(spark, ["1:a,x one", "2:a,x two", "3:b,y", "4:b,y", "5:b,x x three"])
    mislabels_df = validation.find_suspected_mislabels(docs, min_margin=1)
    assert collect_sorted_rows(mislabels_df) == [
        (4, "5", "b", "a", pytest.approx(log(9)))
    ]
    [(lookup_df, scored_df)] = calls
    assert scored_df.count() == 5
    assert collect_sorted_rows(lookup_df.filter("word NOT LIKE ' %'"), "word") == [
        ("x",),
        ("y",),
    ]
