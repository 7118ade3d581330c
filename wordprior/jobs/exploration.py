"""Exploratory analyses that write word lists to a new Parquet folder for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wordprior.operators.clustering import Clusters
from wordprior.operators.model import CountModel
from wordprior.operators.tuning import sweep_vocabulary_sizes
from wordprior.operators.vocabulary import rank_words_by_information_gain
from wordprior.workspace import materialize, ensure_min_partitions, store


def discover_classes(docs: DataFrame, words_path: str) -> DataFrame:
    """Cluster documents, write each cluster's representative words and return the assignments."""
    texts = ensure_min_partitions(materialize(docs))
    clusters = Clusters.fit(texts)
    store(clusters.typical_words(), words_path)
    return clusters.assign(texts)


def select_words(
    model: CountModel,
    test_docs: DataFrame,
    words_path: str,
    sizes: Sequence[int] = (100, 1000, 10000),
) -> DataFrame:
    """Write the top words with their rank and information gain, and test each vocabulary size."""
    top_words = store(rank_words_by_information_gain(model, max(sizes)), words_path)
    return sweep_vocabulary_sizes(model, top_words, test_docs, sizes)
