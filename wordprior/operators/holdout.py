"""Holdout evaluation on a single table, using a train/test split by document id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import IntegralType

from wordprior.operators.corpus import as_documents
from wordprior.operators.evaluation import count_correct, with_accuracy
from wordprior.operators.groups import fill_missing_counts
from wordprior.operators.model import CountModel, merge_word_counts, count_words
from wordprior.workspace import materialize


def split_by_id(
    docs: DataFrame, holdout_modulus: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split documents into training and holdout sets.

    A document is held out if its id, hashed unless integral, is divisible by ``holdout_modulus``.
    """
    is_integral = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    is_holdout = (
        (col("doc_id") if is_integral else xxhash64("doc_id")) % holdout_modulus
    ).eqNullSafe(0)
    return docs.filter(~is_holdout), docs.filter(is_holdout)


def classify_held_out(
    df: DataFrame,
    id_column: str,
    label_column: str,
    text_column: str,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Fit on the training set and return ``label``, ``predicted`` and ``score`` for the holdout."""
    docs = as_documents(df, id_column, text_column, label_column)
    train_df, holdout_df = split_by_id(docs, holdout_modulus)
    return CountModel.fit(train_df).predict(holdout_df)


def evaluate_targets(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Compute the holdout accuracy of one classifier per target column in ``labels``.

    A document is excluded from any target for which it has no value. Words are counted once,
    grouped by all target values, and each target's model is aggregated from those counts.
    """

    def unpivot_targets(df: DataFrame, *id_columns: str) -> DataFrame:
        return df.unpivot(list(id_columns), list(targets), "target", "label").dropna(
            subset="label"
        )

    string_labels = labels.select(
        "doc_id", *(col(name).cast("string") for name in targets)
    )
    train_df, holdout_df = split_by_id(
        docs.select("doc_id", "text").join(string_labels, "doc_id")
    )
    joint_counts = count_words(train_df.withColumn("label", struct(*targets)))
    target_counts = unpivot_targets(
        joint_counts.select("word", "freq", "label.*"), "word", "freq"
    )
    models = CountModel(
        materialize(merge_word_counts(target_counts, ["target"])), ("target",)
    )

    correct_counts = count_correct(
        models.predict(unpivot_targets(holdout_df, "doc_id", "text")), ["target"]
    )
    counts = models.sizes.unionByName(correct_counts, allowMissingColumns=True)
    return with_accuracy(fill_missing_counts(counts, "target", targets))
