"""Training, classification and evaluation jobs that read from and write to storage paths.

With ``strict``, a job fails on the first malformed corpus line; otherwise it skips such lines.
Predictions are written as plain Parquet, and their output folders must not already exist.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, inline

from wordprior.operators.corpus import get_latest_labels
from wordprior.operators.evaluation import (
    accuracy,
    compute_accuracy_and_coverage,
    join_true_labels,
)
from wordprior.operators.model import CountModel, count_words
from wordprior.sources.models import load_model, load_count_model, save_counts
from wordprior.sources.text_files import Paths, read_corpus
from wordprior.workspace import materialize, run_concurrently, store

log = logging.getLogger(__name__)

_MAX_LOGGED_CLASSES = 100


def train(
    spark: SparkSession, corpus_paths: Paths, model_path: str, strict: bool = True
) -> CountModel:
    """Train on corpus files, save the model as the latest version, and return it reloaded."""
    return load_count_model(
        save_counts(count_words(read_corpus(spark, corpus_paths, strict)), model_path)
    )


def train_and_predict(
    spark: SparkSession,
    train_paths: Paths,
    test_paths: Paths,
    output_path: str,
    strict: bool = True,
) -> DataFrame:
    """Train on one corpus and write predictions for another to ``<output_path>/predictions``.

    All class priors are written to ``<output_path>/priors``, and the largest are also logged.
    """
    train_docs, test_docs = (
        read_corpus(spark, paths, strict) for paths in (train_paths, test_paths)
    )
    scorer = CountModel.fit(train_docs).scorer()
    classes = scorer.rosters.rows.select(inline("classes"))
    tables = {
        "priors": classes.select("label", "n_docs", "prior"),
        "predictions": scorer.predict(test_docs),
    }
    priors, predictions = run_concurrently(
        spark, lambda name: store(tables[name], f"{output_path}/{name}"), tables
    )
    if log.isEnabledFor(logging.INFO):
        for row in priors.orderBy(desc("n_docs"), "label").take(_MAX_LOGGED_CLASSES):
            log.info(
                "prior of %r: %.6f (%d documents)", row.label, row.prior, row.n_docs
            )
    return predictions


def train_and_evaluate(
    spark: SparkSession, train_paths: Paths, test_paths: Paths, strict: bool = True
) -> DataFrame:
    """Train on one corpus, then log and return the accuracy on another."""
    train_docs, test_docs = (
        read_corpus(spark, paths, strict) for paths in (train_paths, test_paths)
    )
    metrics = materialize(accuracy(CountModel.fit(train_docs).predict(test_docs)))
    log.info("%d of %d documents correct, accuracy %s", *metrics.first())
    return metrics


def classify(model_path: str, docs: DataFrame, output_path: str) -> DataFrame:
    """Classify documents (``doc_id``, ``text``) with a saved model and write the predictions."""
    model = load_model(docs.sparkSession, model_path)
    return store(model.predict(docs.select("doc_id", "text")), output_path)


def evaluate_predictions(
    predictions_path: str, annotations: DataFrame, strict: bool = True
) -> DataFrame:
    """Compute the accuracy of saved predictions against each document's latest label.

    A prediction without a label fails the job if ``strict``, and counts as unlabelled otherwise.
    """
    predictions = annotations.sparkSession.read.parquet(predictions_path)
    return compute_accuracy_and_coverage(
        join_true_labels(predictions, get_latest_labels(annotations), strict)
    )
