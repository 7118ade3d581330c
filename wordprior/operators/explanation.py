"""Explain predictions by exposing the intermediate scoring steps as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    log,
    posexplode,
)

from wordprior.functions.scores import best_slot, class_at, mask_scores, round_score
from wordprior.functions.text import scoring_tokens
from wordprior.operators.groups import top_n_per_group
from wordprior.operators.model import CountModel, word_probability
from wordprior.operators.scorer import ClassArrays, Scorer
from wordprior.workspace import repartition_by_size

# Keep partitions small: counting and ranking their tokens takes many times the size of the text.
PORTION_BYTES = 4 << 20


def cross_join_classes(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Cross join ``docs`` with the classes, adding each class's ``label`` and ``log_prior``."""
    class_arrays = ClassArrays.gather(
        classes.select("label", log("prior").alias("log_prior"))
    )
    return class_arrays.attach(docs).select(*docs.columns, inline("classes"))


def compute_class_scores(scorer: Scorer, docs: DataFrame) -> DataFrame:
    """Return ``n_tokens``, ``log_prior`` and ``score`` per distinct row of ``docs`` and class."""
    passthrough_columns = [
        name for name in docs.columns if name not in ("label", "text")
    ]
    class_info = class_at(col("slot"))
    return (
        scorer.score_rows(docs.select(*passthrough_columns, "text"))
        .select("*", posexplode("scores").alias("slot", "score"))
        .select(
            *passthrough_columns,
            class_info["label"].alias("label"),
            "n_tokens",
            class_info["bias"].alias("log_prior"),
            "score",
        )
    )


def compute_token_likelihoods(model: CountModel, docs: DataFrame) -> DataFrame:
    """Compute the probability of each distinct token in ``docs`` under each class.

    ``seen`` is false where the class's unseen-word probability applies. Tokens are aggregated
    before the join with the model, so a frequent token is looked up only once.
    """
    token_counts = (
        docs.select(explode(scoring_tokens(col("text"))).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n_occurrences"))
    )
    doc_freq_scorer = Scorer.build(
        model.classes.select("label", "n_docs"),
        model.words.withColumn("weight", col("freq").cast("double")),
        tokenizer=array,
    )
    class_info = class_at(col("slot"))
    doc_freq = col("doc_freq")
    return (
        doc_freq_scorer.score_rows(token_counts.withColumn("text", col("token")))
        .select("*", posexplode("scores").alias("slot", "doc_freq"))
        .select(
            "token",
            class_info["label"].alias("label"),
            "n_occurrences",
            (doc_freq > 0).alias("seen"),
            word_probability(doc_freq, class_info["n_docs"]).alias("prob"),
        )
    )


def find_top_contributing_tokens(
    model: CountModel, docs: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` tokens per ``line_id`` that most favor ``predicted`` over ``runner_up``.

    A token's ``weight`` is the total contribution of its occurrences to the margin between the
    two scores.
    """
    scorer = model.scorer()
    lines = repartition_by_size(
        docs.select("line_id", "text"), PORTION_BYTES, "line_id"
    )
    scores = col("scores")
    best_index = col("first")
    runner_up_index = col("second")
    top_two_df = (
        scorer.score_rows(lines)
        .withColumn("first", best_slot(scores))
        .withColumn("second", best_slot(mask_scores(scores, lambda i: i != best_index)))
        .select("line_id", "first", "second")
    )
    token_counts = (
        lines.join(top_two_df, "line_id")
        .select(
            *top_two_df.columns, explode(scorer.tokenizer(col("text"))).alias("word")
        )
        .groupBy(*top_two_df.columns, "word")
        .count()
    )
    unseen_margin = (
        class_at(best_index)["per_token"] - class_at(runner_up_index)["per_token"]
    )
    contribution = col("count") * (col("for_first") - col("for_second") + unseen_margin)
    positive_contributions = (
        scorer.with_classes(
            scorer.with_weights(token_counts, for_first="first", for_second="second")
        )
        .select(
            *top_two_df.columns,
            col("word").alias("token"),
            round_score(contribution).alias("weight"),
        )
        .filter(col("weight") > 0)
    )
    top_tokens = top_n_per_group(
        positive_contributions, ["line_id"], [desc("weight"), col("token")], n
    )
    return scorer.with_classes(top_tokens).select(
        "line_id",
        "place",
        class_at(best_index)["label"].alias("predicted"),
        class_at(runner_up_index)["label"].alias("runner_up"),
        "token",
        "weight",
    )
