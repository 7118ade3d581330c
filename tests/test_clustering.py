"""Tests for the tables persisted across clustering iterations."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from wordprior.operators.clustering import Clusters


def test_only_final_centroids_stay_persisted(spark, stored_tables):
    texts = [(f"all w{n % 3} v{n % 3} u{n}",) for n in range(30)]
    centroids = Clusters.fit(
        create_df(spark, texts, "text string"), n_clusters=3
    ).centres
    assert len(stored_tables) <= 3

    word_totals = (
        centroids.filter("word NOT LIKE 'u%'")
        .groupBy("word")
        .agg(F.sum("freq"), F.sum("mass"))
    )
    expected_topic_rows = [
        (f"{letter}{n}", 10, pytest.approx(5)) for letter in "vw" for n in range(3)
    ]
    assert collect_sorted_rows(word_totals) == [
        ("all", 30, pytest.approx(15)),
        *expected_topic_rows,
    ]
