"""Plans that evaluate the count model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.jobs import classification, serving
from wordprior.operators import calibration, evaluation, ranking
from wordprior.operators.bootstrap import metric_intervals
from wordprior.operators.corpus import as_documents, get_latest_labels
from wordprior.operators.holdout import evaluate_targets
from wordprior.plans.warehouse import Warehouse
from wordprior.workspace import new_scratch_path, store


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training files and return accuracy over the ids in the test files."""
    files = Warehouse(spark, data_dir).corpus_files("train", "test")
    return classification.train_and_evaluate(
        spark, files["train"], files["test"], strict=False
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over the test ids directly from the warehouse tables."""
    return evaluation.accuracy(Warehouse(spark, data_dir).test_outcomes)


def correct_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ids that are classified correctly."""
    return (
        Warehouse(spark, data_dir)
        .test_outcomes.filter(evaluation.is_correct())
        .select("doc_id")
    )


def evaluate_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store predictions for the incoming documents, then evaluate them against delayed labels."""
    warehouse = Warehouse(spark, data_dir)
    predictions_dir = new_scratch_path(spark, "predictions")
    store(warehouse.scorer.predict(warehouse.incoming_docs), predictions_dir)
    return classification.evaluate_predictions(
        predictions_dir, warehouse.annotations, strict=False
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming document's prediction to its latest label and add a ``correct`` flag."""
    warehouse = Warehouse(spark, data_dir)
    predictions = warehouse.scorer.predict(warehouse.incoming_docs)
    outcomes = evaluation.join_true_labels(
        predictions, get_latest_labels(warehouse.annotations), strict=False
    )
    return outcomes.select("doc_id", "label", "predicted", "correct")


def evaluate_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy on ``documents`` for each target column of the ``labels`` table."""
    warehouse = Warehouse(spark, data_dir)
    docs = as_documents(warehouse.texts("documents"))
    return evaluate_targets(docs, warehouse.table("labels"), ["quality", "toxic"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test ids by true label and predicted class."""
    return evaluation.compute_confusion_matrix(Warehouse(spark, data_dir).test_outcomes)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class on the test corpus."""
    warehouse = Warehouse(spark, data_dir)
    return evaluation.compute_per_class_metrics(
        warehouse.test_outcomes, warehouse.model.classes
    )


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics that account for class imbalance, plus a majority-class baseline."""
    warehouse = Warehouse(spark, data_dir)
    return evaluation.compute_summary_metrics(
        warehouse.test_outcomes, warehouse.model.classes
    )


def accuracy_by_source_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test line accuracy by source and length to show where the model underperforms."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.test_docs.select("line_id", "source", "label", "text")
    return evaluation.compute_accuracy_by_source_and_length(
        warehouse.scorer.classify_rows(lines)
    )


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the true label is among the top k predictions, for each k."""
    warehouse = Warehouse(spark, data_dir)
    return ranking.top_k_accuracy(warehouse.test_scores, warehouse.scorer.n_classes)


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC and average precision for each class over the test ids."""
    warehouse = Warehouse(spark, data_dir)
    return ranking.compute_one_vs_rest_auc(warehouse.test_scores, warehouse.scorer)


def precision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each class's margin threshold for auto-accepting predictions at 90% precision."""
    return ranking.compute_precision_thresholds(Warehouse(spark, data_dir).test_scores)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reliability table comparing predicted confidence with observed accuracy."""
    return calibration.calibration_bins(Warehouse(spark, data_dir).test_scores)


def temperature_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate probabilities with temperature scaling and save the temperature with the model."""
    warehouse = Warehouse(spark, data_dir)
    return serving.calibrate(warehouse.stored_model(), warehouse.test_docs).as_table(
        spark
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for test accuracy and macro F1."""
    warehouse = Warehouse(spark, data_dir)
    return metric_intervals(warehouse.test_outcomes, warehouse.model.classes)
