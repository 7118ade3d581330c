"""Plans that train the count model and expose its counts and probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wordprior.jobs.classification import train
from wordprior.operators.model import (
    CountModel,
    count_docs_per_class,
    count_words,
    with_priors,
    word_probability,
)
from wordprior.plans.warehouse import Warehouse
from wordprior.sources.models import load_model
from wordprior.workspace import new_scratch_path


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus files, save the model, and return its counts and probabilities."""
    corpus_paths = Warehouse(spark, data_dir).corpus_files("train")
    model = train(
        spark, corpus_paths["train"], new_scratch_path(spark, "model"), strict=False
    )
    return model.probabilities()


def materialize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's raw counts; rows with a null word hold per-class line counts."""
    return load_model(spark, Warehouse(spark, data_dir).stored_model()).counts


def class_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training lines per class."""
    return count_docs_per_class(Warehouse(spark, data_dir).train_docs)


def total_doc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed training lines."""
    return Warehouse(spark, data_dir).train_docs.agg(count("*").alias("total_docs"))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's prior as its fraction of the training lines."""
    return with_priors(class_doc_counts(spark, data_dir))


def class_word_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency of each word in each class's training lines."""
    model = CountModel(count_words(Warehouse(spark, data_dir).train_docs))
    return model.words.withColumnRenamed("freq", "doc_freq")


def word_conditionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed conditional probability for each observed class-word pair."""
    return conditional_table(spark, data_dir).filter(col("word").isNotNull())


def unseen_word_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's fallback probability for unseen words."""
    fallback_prob = word_probability(lit(0), col("n_docs"))
    return class_doc_counts(spark, data_dir).select(
        "label", fallback_prob.alias("prob")
    )


def conditional_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word probabilities; rows with a null word hold each class's fallback."""
    return (
        Warehouse(spark, data_dir).model.probabilities().select("label", "word", "prob")
    )
