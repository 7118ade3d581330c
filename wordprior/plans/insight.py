"""Plans that profile the training corpus and monitor incoming documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wordprior.jobs import exploration
from wordprior.operators import drift, sketches, vocabulary
from wordprior.operators.corpus import get_latest_labels, latest_texts
from wordprior.operators.decisions import compute_margin_quantiles
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.novelty import novelty
from wordprior.plans.warehouse import Warehouse
from wordprior.workspace import materialize, new_scratch_path, ensure_min_partitions


def class_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training corpus size, line length and vocabulary statistics for each class."""
    return vocabulary.profile_corpus(Warehouse(spark, data_dir).train_docs)


def indicative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words for each class, ranked by chi-square."""
    return vocabulary.rank_words_by_chi_square(Warehouse(spark, data_dir).model)


def class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise vocabulary similarity between classes to find candidates for merging."""
    return vocabulary.class_similarity(Warehouse(spark, data_dir).model)


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class and overall vocabulary sizes as a cheap proxy for model size."""
    return sketches.estimate_vocabulary_sizes(Warehouse(spark, data_dir).train_docs)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least 5% of a class's lines, without a full word count."""
    return sketches.find_frequent_words(Warehouse(spark, data_dir).train_docs)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the score margin on incoming documents, per predicted class."""
    return compute_margin_quantiles(Warehouse(spark, data_dir).incoming_scores)


def daily_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily out-of-vocabulary rate and class distribution drift of incoming text."""
    tables = Warehouse(spark, data_dir)
    return drift.compute_daily_drift(tables.model, tables.deliveries)


def class_mix_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the class distribution of incoming documents, alongside the training priors."""
    tables = Warehouse(spark, data_dir)
    return drift.estimate_class_mix(tables.model, tables.incoming_docs)


def discover_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming documents into up to 20 clusters and save each cluster's top words.

    Labels are not used for clustering; they are included only to evaluate the result.
    """
    tables = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "cluster-words")
    clusters = exploration.discover_classes(latest_texts(tables.deliveries), output_dir)
    labeled_clusters = clusters.join(
        get_latest_labels(tables.annotations), "doc_id", "left"
    )
    return labeled_clusters.select("doc_id", "label", "cluster")


def detect_untrained_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the novelty of each incoming document to detect topics missing from the training data.

    ``untrained`` indicates whether reviewers assigned the document to a catalog class with no
    training lines. It does not affect ``novelty`` and is included only to evaluate that score.
    """
    tables = Warehouse(spark, data_dir)
    novelty_scores = novelty(
        tables.model,
        ensure_min_partitions(materialize(latest_texts(tables.deliveries))),
    )
    catalog_labels = tables.table("class_catalog").select(
        "label", lit(True).alias("untrained")
    )
    labels = catalog_labels.union(tables.model.classes.select("label", lit(False)))
    label_flags = broadcast_if_small(
        labels.groupBy("label").agg(F.min("untrained").alias("untrained"))
    )
    doc_flags = (
        get_latest_labels(tables.annotations).join(label_flags, "label").drop("label")
    )
    return novelty_scores.join(doc_flags, "doc_id", "left")
