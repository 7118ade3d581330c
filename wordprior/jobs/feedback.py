"""Retrain on newly labelled deliveries and promote the new model only if it is more accurate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wordprior.functions.arrays import explode_literals
from wordprior.operators.corpus import union_with_key
from wordprior.operators.evaluation import is_correct, with_baseline
from wordprior.operators.groups import fill_missing_counts
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, count_words
from wordprior.sources.models import ModelRegistry
from wordprior.workspace import materialize


def retrain(
    current: CountModel,
    feedback: DataFrame,
    test_docs: DataFrame,
    registry: ModelRegistry,
) -> DataFrame:
    """Register ``current`` and a ``candidate`` updated with feedback, and activate the better one.

    Feedback with labels unknown to ``current`` is ignored, so a typo cannot create a new class.
    The candidate must classify strictly more test documents correctly. Returns metrics for both
    models, where ``n_changed`` counts the predictions that differ from those of ``current``.
    """
    known_labels = broadcast_if_small(current.classes.select("label"))
    candidate = current.plus(
        count_words(feedback).join(known_labels, "label", "left_semi")
    )
    models = {"current": current, "candidate": candidate}
    versions = {
        name: registry.register(name, model).number for name, model in models.items()
    }

    counts = {
        name: model.counts.select("label", "word", "freq")
        for name, model in models.items()
    }
    comparison = materialize(
        _compare_models(
            CountModel(union_with_key(counts, "model"), ("model",)), test_docs
        )
    )
    n_correct = dict(comparison.select("model", "n_correct").collect())
    best_name = (
        "candidate" if n_correct["candidate"] > n_correct["current"] else "current"
    )
    registry.activate(best_name, versions[best_name])
    return comparison.withColumn("active", col("model") == best_name)


def _compare_models(combined_model: CountModel, test_docs: DataFrame) -> DataFrame:
    model_names = ["current", "candidate"]
    predictions = combined_model.predict(
        test_docs.withColumn("model", explode_literals(model_names))
    )
    metrics = (
        with_baseline(predictions, "model", "current")
        .groupBy("model")
        .agg(
            count("*").alias("n_total"),
            count_if(is_correct()).alias("n_correct"),
            count_if(col("predicted") != col("baseline")).alias("n_changed"),
        )
    )
    counts = combined_model.sizes.unionByName(metrics, allowMissingColumns=True)
    return fill_missing_counts(counts, "model", model_names)
