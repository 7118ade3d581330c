"""Hyperparameter sweeps, evaluated by accuracy on a test corpus.

A sweep scans the training texts once and looks up each test token once. A token's weight for each
parameter value is computed from its counts during score aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
)

from wordprior.functions.arrays import explode_literals
from wordprior.functions.text import distinct_words, lower_ascii, words
from wordprior.operators.corpus import union_with_key
from wordprior.operators.evaluation import (
    count_correct,
    is_correct,
    with_accuracy,
    with_baseline,
)
from wordprior.operators.groups import fill_missing_counts
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, fit_subsets, word_probability
from wordprior.operators.scorer import ClassArrays, Scorer, ParamGrid
from wordprior.workspace import repartition_by_size, materialize

# Keep partitions small: a task holds sums for every text and grid value, many times its input size.
PORTION_BYTES = 16 << 20


def _evaluate_param_grid(
    scorer: Scorer, test_docs: DataFrame, extra_counts: DataFrame | None = None
) -> DataFrame:
    """Return ``n_total``, ``n_correct``, ``accuracy`` and any ``extra_counts`` per grid value."""
    key = scorer.settings.key
    partition_cols = [
        name for name in ("line_id", "doc_id", "text") if name in test_docs.columns
    ]
    repartitioned = repartition_by_size(test_docs, PORTION_BYTES, *partition_cols)
    counts = count_correct(
        scorer.predict(repartitioned).dropna(subset="predicted"), [key]
    )
    if extra_counts is not None:
        counts = extra_counts.unionByName(counts, allowMissingColumns=True)
    return with_accuracy(fill_missing_counts(counts, key, scorer.settings.values))


def tune_smoothing(
    model: CountModel,
    test_docs: DataFrame,
    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 2.0, 10.0),
) -> DataFrame:
    """Compute accuracy per smoothing ``alpha`` and flag the ``best``; ties go to the smallest."""
    scorer = model.scorer_for(
        ParamGrid("alpha", alphas, "log1p({0} / alpha)"), col("alpha")
    )
    results = materialize(_evaluate_param_grid(scorer, test_docs))
    best_alpha = min_by("alpha", struct(-col("n_correct"), "alpha"))
    return results.withColumn("best", col("alpha") == results.agg(best_alpha).scalar())


def sweep_pruning_thresholds(
    model: CountModel,
    test_docs: DataFrame,
    thresholds: Sequence[int] = (1, 2, 5, 10, 50),
) -> DataFrame:
    """Compute model size and accuracy after pruning word-class pairs below ``min_doc_freq``."""
    key = "min_doc_freq"
    model_sizes = (
        model.words.withColumn(key, explode_literals(thresholds))
        .groupBy(key)
        .agg(count_if(col("freq") >= col(key)).alias("n_pairs"))
    )
    grid = ParamGrid(key, thresholds, "if({0} >= min_doc_freq, log1p({0}), 0D)")
    return _evaluate_param_grid(model.scorer_for(grid), test_docs, model_sizes)


def sweep_vocabulary_sizes(
    model: CountModel,
    ranked_words: DataFrame,
    test_docs: DataFrame,
    sizes: Sequence[int],
) -> DataFrame:
    """Compute accuracy using only the top ``k`` words by ``rank``, ignoring all other tokens."""
    rank = col("rank")
    grid = ParamGrid("k", sizes, "{0}")
    # A selected word also penalizes classes that have not seen it, so every class needs a weight.
    word_class_pairs = (
        ClassArrays.gather(model.classes.select("label", "n_docs"))
        .attach(ranked_words.select("rank", "word"))
        .select("rank", "word", inline("classes"))
    )
    observed_counts = model.words.join(
        broadcast_if_small(ranked_words.select("word")), "word"
    )
    weight = log(word_probability(col("freq"), col("n_docs")))
    weights = (
        word_class_pairs.join(observed_counts, ["word", "label"], "left")
        .fillna(0, "freq")
        .withColumn(
            "weight", array(*(when(rank <= k, weight).otherwise(0.0) for k in sizes))
        )
    )
    classes = model.classes_for(grid).select("k", "label", log("prior").alias("bias"))
    vocab_sizes = (
        ranked_words.withColumn("k", explode_literals(sizes))
        .groupBy("k")
        .agg(count_if(rank <= col("k")).alias("n_words"))
    )
    return _evaluate_param_grid(
        Scorer.build(classes, weights, settings=grid), test_docs, vocab_sizes
    )


def learning_curve(
    train_docs: DataFrame,
    test_docs: DataFrame,
    percents: Sequence[int] = (5, 10, 25, 50, 100),
) -> DataFrame:
    """Compute accuracy for nested training subsets of ``pct`` percent, sampled by ``line_id``."""
    bucket = pmod("line_id", lit(100))
    scorer, subset_sizes = fit_subsets(
        train_docs, "pct", {pct: bucket < pct for pct in percents}
    )
    return _evaluate_param_grid(scorer, test_docs, subset_sizes)


def compare_tokenizers(train_docs: DataFrame, test_docs: DataFrame) -> DataFrame:
    """Compare three tokenizer variants with the ``original`` training and scoring tokenizers.

    Each variant splits both corpora the same way. ``n_gained`` and ``n_lost`` count the documents
    that become correctly and incorrectly classified. A ``mcnemar`` statistic above 3.84 means the
    difference is significant at the 5 percent level.
    """

    def tokenize_lowercase(text: Column) -> Column:
        return words(lower_ascii(text))

    scorer = CountModel.fit(train_docs).scorer()
    lowercase_model = CountModel.fit(
        train_docs.withColumn("text", lower_ascii(col("text")))
    )
    scorers = {
        "original": scorer,
        "same_split": scorer.with_tokenizer(words),
        "word_set": scorer.with_tokenizer(distinct_words),
        "lower_case": lowercase_model.scorer(tokenizer=tokenize_lowercase),
    }
    predictions = union_with_key(
        {name: scorers[name].predict(test_docs) for name in scorers}, "variant"
    )
    baseline_correct = col("baseline") == col("label")
    counts = (
        with_baseline(predictions, "variant", "original")
        .groupBy("variant")
        .agg(
            count("*").alias("n_total"),
            count_if(is_correct()).alias("n_correct"),
            count_if(is_correct() & ~baseline_correct).alias("n_gained"),
            count_if(~is_correct() & baseline_correct).alias("n_lost"),
        )
    )
    n_gained = col("n_gained")
    n_lost = col("n_lost")
    mcnemar = try_divide(F.pow(n_gained - n_lost, 2), n_gained + n_lost)
    return fill_missing_counts(counts, "variant", scorers).withColumn(
        "mcnemar", mcnemar
    )
