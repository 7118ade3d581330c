"""Plans that classify documents with the count model and explain the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.jobs import classification
from wordprior.operators import decisions, explanation, routing
from wordprior.operators.holdout import classify_held_out
from wordprior.operators.model import count_docs_per_class, with_priors
from wordprior.plans.warehouse import Warehouse
from wordprior.workspace import new_scratch_path


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train on the corpus files and write one prediction per test document ID."""
    train_path, test_path = (
        Warehouse(spark, data_dir).corpus_files("train", "test").values()
    )
    output_dir = new_scratch_path(spark, "run")
    return classification.train_and_predict(
        spark, train_path, test_path, output_dir, strict=False
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and score per test document ID, reading the tables directly."""
    tables = Warehouse(spark, data_dir)
    return tables.scorer.predict(tables.test_docs.drop("label"))


def classify_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents using only a saved model, and write the predictions."""
    tables = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    return classification.classify(
        tables.stored_model(), tables.incoming_docs, output_dir
    )


def classify_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of ``documents`` and predict on the held-out 20%."""
    documents = Warehouse(spark, data_dir).texts("documents")
    return classify_held_out(
        documents, id_column="doc_id", label_column="lang", text_column="text"
    )


def doc_class_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the test lines with all candidate classes and their log priors."""
    tables = Warehouse(spark, data_dir)
    classes = with_priors(count_docs_per_class(tables.train_docs))
    return explanation.cross_join_classes(
        classes, tables.test_docs.select("line_id", "doc_id")
    )


def token_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likelihood of each distinct test token per class, including unseen tokens."""
    tables = Warehouse(spark, data_dir)
    return explanation.compute_token_likelihoods(tables.model, tables.test_docs)


def doc_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total log score of each test line for each class."""
    tables = Warehouse(spark, data_dir)
    lines = tables.test_docs.select("line_id", "doc_id", "text")
    return explanation.compute_class_scores(tables.scorer, lines)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tokens contributing most to each test line's margin over the runner-up."""
    tables = Warehouse(spark, data_dir)
    return explanation.find_top_contributing_tokens(tables.model, tables.test_docs)


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three classes and their probabilities for each incoming document."""
    return decisions.top_classes(Warehouse(spark, data_dir).incoming_scores)


def cost_sensitive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming documents by minimizing the expected misclassification cost."""
    tables = Warehouse(spark, data_dir)
    catalog = tables.table("class_catalog")
    return decisions.predict_min_cost_classes(
        tables.model, catalog, tables.incoming_docs
    )


def least_confident_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelling queue of the 50 lowest-margin unlabelled documents per predicted class."""
    tables = Warehouse(spark, data_dir)
    return decisions.select_least_confident(tables.incoming_scores, tables.annotations)


def per_source_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test line with the model for its source, falling back to the global model."""
    tables = Warehouse(spark, data_dir)
    return routing.classify_per_source(tables.train_docs, tables.test_docs)


def two_level_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test line hierarchically: by catalog topic group, then by class within it."""
    tables = Warehouse(spark, data_dir)
    return routing.classify_two_level(
        tables.model, tables.table("class_catalog"), tables.test_docs
    )
