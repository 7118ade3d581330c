"""Compare the priors, word probabilities and predictions of two models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from wordprior.operators.corpus import union_with_key
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, build_multi_model_scorer
from wordprior.workspace import materialize

MODEL_VERSIONS = ("old", "new")
DIFF_COLUMNS = (
    "kind",
    "label",
    "word",
    "doc_id",
    "old_class",
    "new_class",
    "old_value",
    "new_value",
)


def diff_models(old: CountModel, new: CountModel, docs: DataFrame) -> DataFrame:
    """Return one row per difference, with ``kind`` set to ``prior``, ``word`` or ``prediction``.

    Priors and word probabilities are compared as exact fractions, and a null ``word`` represents a
    class's unseen words. The value is null for a model that lacks the class. Predictions are
    compared per ``doc_id`` and include both classes and their scores.
    """
    count_dfs = (model.counts.select("label", "word", "freq") for model in (old, new))
    tagged_counts = union_with_key(dict(zip(MODEL_VERSIONS, count_dfs)), "side")
    counts = materialize(
        tagged_counts.groupBy("label", "word").agg(*_pivot_by_version("freq")).fillna(0)
    )
    classes = union_with_key(
        dict(zip(MODEL_VERSIONS, (old.classes, new.classes))), "side"
    ).groupBy("label")
    classes = broadcast_if_small(
        classes.agg(*_pivot_by_version("n_docs"), *_pivot_by_version("total_docs"))
    )

    is_seen = col("word").isNotNull().cast("int")
    priors = [
        (col(f"{side}_n_docs"), col(f"{side}_total_docs")) for side in MODEL_VERSIONS
    ]
    word_probs = [
        (col(f"{side}_freq") * is_seen + 1, col(f"{side}_n_docs") + 2)
        for side in MODEL_VERSIONS
    ]
    diffs_by_kind = {
        "prior": _filter_changed_fractions(classes, priors),
        "word": _filter_changed_fractions(counts.join(classes, "label"), word_probs),
        "prediction": _find_changed_predictions(counts, docs.select("doc_id", "text")),
    }

    def align_schema(df: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None).cast("string")
            for name in DIFF_COLUMNS
            if name not in df.columns
        }
        return df.withColumns(missing_columns).select(*DIFF_COLUMNS[1:])

    return union_with_key(
        {kind: align_schema(df) for kind, df in diffs_by_kind.items()}, "kind"
    )


def _pivot_by_version(name: str) -> list[Column]:
    """Build aggregates that pivot a column into ``old_<name>`` and ``new_<name>``."""
    return [
        expr(f"max(if(side = '{side}', {name}, NULL)) AS {side}_{name}")
        for side in MODEL_VERSIONS
    ]


def _filter_changed_fractions(
    df: DataFrame, fractions: list[tuple[Column, Column]]
) -> DataFrame:
    """Keep rows whose old and new fractions differ, adding ``old_value`` and ``new_value``."""
    (old_num, old_den), (new_num, new_den) = fractions
    is_integral = all(
        dtype == "bigint"
        for _, dtype in df.select(old_num, old_den, new_num, new_den).dtypes
    )
    cast_type = "decimal(19, 0)" if is_integral else "double"
    is_equal = old_num.cast(cast_type) * new_den.cast(cast_type) == new_num.cast(
        cast_type
    ) * old_den.cast(cast_type)
    return df.filter(~is_equal.eqNullSafe(True)).withColumns(
        {"old_value": old_num / old_den, "new_value": new_num / new_den}
    )


def _find_changed_predictions(counts: DataFrame, docs: DataFrame) -> DataFrame:
    freqs = array(*(f"{side}_freq" for side in MODEL_VERSIONS)).alias("freqs")
    scorer = build_multi_model_scorer(
        counts.select("label", "word", freqs), "side", MODEL_VERSIONS
    )
    return (
        scorer.predict(docs)
        .withColumnsRenamed({"predicted": "class", "score": "value"})
        .groupBy("doc_id")
        .agg(*_pivot_by_version("class"), *_pivot_by_version("value"))
        .filter(~col("old_class").eqNullSafe(col("new_class")))
    )
