"""Plans that validate the count model and tune its hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordprior.jobs.exploration import select_words
from wordprior.operators import tuning, validation
from wordprior.plans.warehouse import Warehouse
from wordprior.workspace import new_scratch_path


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy with five-fold cross-validation, which needs no test corpus."""
    return validation.cross_validate(Warehouse(spark, data_dir).train_docs)


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out prediction for each training line."""
    return validation.predict_leave_one_out(Warehouse(spark, data_dir).train_docs)


def suspected_mislabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training lines for review when leave-one-out confidently predicts a different label."""
    return validation.find_suspected_mislabels(Warehouse(spark, data_dir).train_docs)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the accuracy of weekly retraining on a rolling window of the previous four weeks."""
    return validation.run_weekly_backtest(Warehouse(spark, data_dir).train_docs)


def smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test accuracy for six values of the smoothing parameter and flag the best."""
    tables = Warehouse(spark, data_dir)
    return tuning.tune_smoothing(tables.model, tables.test_docs)


def model_pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between model size and test accuracy when pruning rare class-word pairs."""
    tables = Warehouse(spark, data_dir)
    return tuning.sweep_pruning_thresholds(tables.model, tables.test_docs)


def word_selection_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the most informative words and evaluate vocabularies of the top 100, 1,000 and 10,000."""
    tables = Warehouse(spark, data_dir)
    return select_words(
        tables.model, tables.test_docs, new_scratch_path(spark, "selected-words")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test accuracy by training set size to show whether more labelled data would help."""
    tables = Warehouse(spark, data_dir)
    return tuning.learning_curve(tables.train_docs, tables.test_docs)


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether using one tokenizer for training and test data significantly improves accuracy."""
    tables = Warehouse(spark, data_dir)
    return tuning.compare_tokenizers(tables.train_docs, tables.test_docs)
