"""Composite classifiers that route each line to one of several models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from wordprior.functions.arrays import explode_literals
from wordprior.functions.scores import best_slot, class_at, mask_scores
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import (
    CountModel,
    merge_word_counts,
    count_words,
    with_priors,
)
from wordprior.workspace import materialize

DEFAULT_TOPIC_GROUP = "other"


def classify_per_source(train_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Classify each line with the model trained on its ``source``.

    Lines whose source is null or has no training data fall back to a model trained on all lines,
    and have ``own_model`` set to false.
    """
    model_keys = ("own_model", "feed")
    has_own_model = col("own_model")
    source_key = when(has_own_model, col("source")).otherwise("")
    source_and_pooled_counts = (
        count_words(train_docs, ["source"])
        .withColumn("own_model", explode_literals([True, False]))
        .withColumn("feed", source_key)
        .filter(col("feed").isNotNull())
    )
    models = CountModel(
        materialize(merge_word_counts(source_and_pooled_counts, model_keys)), model_keys
    )

    trained_sources = (
        models.classes.filter(has_own_model)
        .select(col("feed").alias("source"), has_own_model)
        .distinct()
    )
    routed = (
        docs.select("line_id", "source", "text")
        .join(broadcast_if_small(trained_sources), "source", "left")
        .fillna(False, ["own_model"])
        .withColumn("feed", source_key)
    )
    classified = models.scorer().classify_rows(routed)
    return classified.select("line_id", "source", "own_model", "predicted", "score")


def classify_two_level(
    model: CountModel, catalog: DataFrame, docs: DataFrame
) -> DataFrame:
    """Predict each line's ``topic_group``, then the best class within that group.

    Groups and classes are the nodes of one tree. A group's counts are summed over its classes, and
    a node's prior is normalized over its siblings. All nodes are scored in a single pass, then the
    best path is selected top-down. Classes without a group in ``catalog`` default to ``other``.
    """
    group = coalesce("topic_group", lit(DEFAULT_TOPIC_GROUP))
    group_node = struct(lit(None).cast("string").alias("parent"), group.alias("name"))
    class_node = struct(group.alias("parent"), col("label").alias("name"))
    counts_with_group = model.counts.join(
        broadcast_if_small(catalog.select("label", "topic_group")), "label", "left"
    )
    node_counts = counts_with_group.withColumn(
        "label", explode(array(group_node, class_node))
    )
    tree_model = CountModel(materialize(merge_word_counts(node_counts)))
    nodes = with_priors(
        tree_model.classes.select("label", "label.*", "n_docs"), ["parent"]
    )

    def best_child_slot(parent: Column) -> Column:
        return best_slot(
            mask_scores(
                col("scores"), lambda slot: class_at(slot)["parent"].eqNullSafe(parent)
            )
        )

    slot = col("slot")
    return (
        tree_model.scorer(classes=nodes)
        .score_rows(docs.select("line_id", "text"))
        .withColumn("predicted_group", class_at(best_child_slot(lit(None)))["name"])
        .withColumn("slot", best_child_slot(col("predicted_group")))
        .select(
            "line_id",
            "predicted_group",
            class_at(slot)["name"].alias("predicted"),
            col("scores")[slot].alias("score"),
        )
    )
