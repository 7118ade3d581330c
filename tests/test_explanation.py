"""Tests for how token explanations are partitioned across tasks."""

import re

from tests.helpers import SPORT_AND_TECH, corpus, get_query_plan, collect_sorted_rows
from wordprior import CountModel
from wordprior.operators import explanation


def test_partition_count_scales_with_text_size(spark, monkeypatch, broadcast_limit):
    broadcast_limit(1 << 20)
    model = CountModel.fit(corpus(spark, SPORT_AND_TECH))
    docs = corpus(spark, SPORT_AND_TECH * 10)
    baseline = collect_sorted_rows(
        explanation.find_top_contributing_tokens(model, docs)
    )
    monkeypatch.setattr(explanation, "PORTION_BYTES", 200, raising=False)
    tokens_df = explanation.find_top_contributing_tokens(model, docs)
    partition_counts = re.findall(
        r"hashpartitioning\(line_id#\d+L, (\d+)\)", get_query_plan(tokens_df)
    )
    assert min(map(int, partition_counts)) >= 8
    assert collect_sorted_rows(tokens_df) == baseline
