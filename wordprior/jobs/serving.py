"""Calibrate stored models, serve the active model, and compare versions before promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordprior.functions.scores import best_slot, probabilities
from wordprior.operators.calibration import Calibration, fit_temperature
from wordprior.operators.differences import diff_models
from wordprior.operators.scorer import with_prediction
from wordprior.sources.models import (
    ModelRegistry,
    load_count_model,
    load_temperature,
    save_temperature,
)
from wordprior.sources.versions import Version
from wordprior.workspace import store


def calibrate(model_folder: str, test_docs: DataFrame) -> Calibration:
    """Fit the temperature of a stored model on labelled documents, and save it with the model."""
    return _calibrate(Version.open(test_docs.sparkSession, model_folder), test_docs)[0]


def calibrate_active_model(registry_folder: str, test_docs: DataFrame) -> Calibration:
    """:func:`calibrate` the active model, then activate the calibrated version."""
    registry = ModelRegistry(test_docs.sparkSession, registry_folder)
    name, version = registry.open_active()
    if Version.open(version.spark, version.folder).number != version.number:
        version = registry.register(name, load_count_model(version))
    calibration, calibrated_version = _calibrate(version, test_docs)
    registry.activate(name, calibrated_version.number)
    return calibration


def classify_with_active(
    registry_folder: str, docs: DataFrame, output: str
) -> DataFrame:
    """Write the active model's prediction and calibrated ``confidence`` for each document."""
    name, version = ModelRegistry(docs.sparkSession, registry_folder).open_active()
    temperature = load_temperature(version)
    scores = col("scores")
    scored = (
        load_count_model(version)
        .scorer()
        .score_documents(docs.select("doc_id", "text"))
    )
    predictions = with_prediction(scored).select(
        "doc_id",
        lit(name).alias("model"),
        lit(version.number).alias("version"),
        lit(float(temperature)).alias("temperature"),
        "predicted",
        probabilities(scores, temperature)[best_slot(scores)].alias("confidence"),
    )
    return store(predictions, output)


def compare_versions(old: Version, new: Version, docs: DataFrame) -> DataFrame:
    """Run :func:`diff_models` on two stored versions, which may come from different folders."""
    return diff_models(load_count_model(old), load_count_model(new), docs)


def _calibrate(version: Version, test_docs: DataFrame) -> tuple[Calibration, Version]:
    calibration = fit_temperature(
        load_count_model(version).scorer().score_documents(test_docs)
    )
    return calibration, save_temperature(version, calibration.temperature or 1.0)
