"""Accuracy estimation using only the training corpus.

Counts are additive, so one pass over the documents trains every model in a validation scheme, and
a second pass scores each document with the model it was held out from. Documents must have a
unique ``line_id`` and are evaluated individually.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    get,
    lit,
    log1p,
    pmod,
    transform,
    try_divide,
    when,
)

from wordprior.functions.arrays import explode_literals
from wordprior.functions.scores import class_at, round_score, class_index
from wordprior.functions.times import utc_week
from wordprior.operators.evaluation import count_correct, with_accuracy
from wordprior.operators.groups import fill_missing_counts, with_totals
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, merge_word_counts, fit_subsets
from wordprior.operators.scorer import (
    ParamGrid,
    select_best_prediction,
    with_prediction,
)
from wordprior.workspace import materialize


def cross_validate(docs: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return k-fold cross-validation accuracy per fold. Folds are assigned by ``line_id``."""
    fold = pmod("line_id", lit(n_folds)).cast("int")
    scorer, train_sizes = fit_subsets(
        docs, "fold", {n: fold != n for n in range(n_folds)}
    )
    docs_with_fold = docs.select(fold.alias("fold"), "line_id", "label", "text")
    correct_counts = count_correct(scorer.classify_rows(docs_with_fold), ["fold"]).drop(
        "n_total"
    )
    counts = train_sizes.unionByName(correct_counts, allowMissingColumns=True)
    per_fold = fill_missing_counts(counts, "fold", range(n_folds))

    # Each line is in all training sets but one, so the corpus size can be derived from their sizes.
    n_lines = train_sizes.selectExpr(f"sum(n_train) div {n_folds - 1}").scalar()
    n_total = (n_lines - col("n_train")).alias("n_total")
    fold_counts = per_fold.select("fold", "n_train", n_total, "n_correct")
    return with_accuracy(fold_counts.filter(col("n_total") > 0))


def predict_leave_one_out(docs: DataFrame) -> DataFrame:
    """Return each line's ``predicted`` class and ``score`` from a model fit on all other lines."""
    return select_best_prediction(
        _score_leave_one_out(docs.select("line_id", "label", "text")),
        ["line_id", "label"],
    )


def find_suspected_mislabels(docs: DataFrame, min_margin: float = 10.0) -> DataFrame:
    """Return lines whose leave-one-out prediction outscores their label by at least ``min_margin``.

    A line that is the only example of its label has no score for that label, and is returned with
    a null ``margin``. See :func:`predict_leave_one_out`.
    """
    key_cols = ["line_id", "doc_id", "label"]
    margin = col("margin")
    scored = _score_leave_one_out(docs.select(*key_cols, "text")).withColumn(
        "stated", get("scores", "own_slot")
    )
    return (
        select_best_prediction(scored, key_cols, smallest=["stated"])
        .select(
            *key_cols,
            "predicted",
            round_score(col("score") - col("stated")).alias("margin"),
        )
        .filter(
            (col("predicted") != col("label"))
            & (margin.isNull() | (margin >= min_margin))
        )
    )


def _score_leave_one_out(docs: DataFrame) -> DataFrame:
    """Return each line's ``scores`` and prediction, with its label's class index as ``own_slot``.

    Leaving a line out only decrements its own class's counts by one, so the adjustment is applied
    during scoring. Words that occur in a single line drop to zero and are excluded from the lookup.
    """
    model = CountModel.fit(docs)
    label_index = col("own_slot")
    is_singleton_word = col("word").isNotNull() & (col("n_lines") == 1)
    pruned_counts = with_totals(model.counts, ["word"], n_lines=F.sum("freq")).filter(
        ~is_singleton_word
    )
    weight_template = "log1p(greatest({0} - if({1} = own_slot, n_left_out, 0), 0))"
    param_grid = ParamGrid("n_left_out", [1], weight_template)
    prior = try_divide("n_docs", col("total_docs") - 1)
    classes = model.classes_for(param_grid).withColumn("prior", prior)
    scorer = CountModel(pruned_counts).scorer_for(param_grid, classes=classes)

    def adjust_for_class_size(score: Column, index: Column) -> Column:
        n_docs = class_at(index)["n_docs"]
        adjustment = log1p(-1 / n_docs) + col("n_tokens") * log1p(1 / (n_docs + 1))
        return when(index != label_index, score).when(
            index == label_index, score + adjustment
        )

    docs_with_classes = scorer.with_classes(docs.withColumn(param_grid.key, lit(1)))
    indexed_docs = docs_with_classes.withColumn(
        "own_slot", class_index(col("label"))
    ).drop("classes")
    scored = scorer.score_rows(indexed_docs)
    return with_prediction(
        scored.withColumn("scores", transform("scores", adjust_for_class_size))
    )


def run_weekly_backtest(docs: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Return accuracy per ``loaded_at`` week, training on the preceding ``window_weeks`` weeks."""
    week = utc_week(col("loaded_at"))
    docs_with_week = docs.select(week.alias("week_start"), "line_id", "label", "text")
    weekly_model = CountModel.fit(docs_with_week, ["week_start"])
    weeks = broadcast_if_small(weekly_model.classes.select("week_start").distinct())
    shifted_counts = (
        weekly_model.counts.withColumn(
            "weeks_later", explode_literals(range(1, window_weeks + 1))
        )
        .withColumn("week_start", date_add("week_start", 7 * col("weeks_later")))
        .join(weeks, "week_start", "left_semi")
    )
    rolling_model = CountModel(
        materialize(merge_word_counts(shifted_counts, weekly_model.by)), weekly_model.by
    )
    outcomes = with_prediction(rolling_model.scorer().score_rows(docs_with_week))
    outcomes = outcomes.withColumn("n_train", class_at(lit(0))["total_docs"])
    return with_accuracy(count_correct(outcomes, ["week_start", "n_train"]))
