"""Naive Bayes variants, each expressed as biases and weights for the shared ``Scorer``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
)

from wordprior.functions.text import (
    distinct_words,
    hash_buckets,
    scoring_tokens,
    words,
    words_and_pairs,
)
from wordprior.operators.groups import with_totals
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, count_words
from wordprior.operators.scorer import Scorer


def _vocabulary_size(model: CountModel) -> Column:
    return model.words.agg(count_distinct("word")).scalar()


def _with_class_sum(
    model: CountModel, word_counts: DataFrame, value: Column, output_col: str
) -> DataFrame:
    class_sums = word_counts.groupBy("label").agg(F.sum(value).alias(output_col))
    return model.classes.join(class_sums, "label", "left").fillna(0, [output_col])


def _join_class_columns(
    model: CountModel, classes: DataFrame, *columns: str
) -> DataFrame:
    return model.words.join(
        broadcast_if_small(classes.select("label", *columns)), "label"
    )


def _safe_log_count(count: Column) -> Column:
    """Return ``log(max(count, 1))``. The count is 0 only when there are no words to score."""
    return log(greatest(count, lit(1)))


def build_multinomial_scorer(docs: DataFrame) -> Scorer:
    """Train multinomial Naive Bayes: ``(tf + 1) / (class tokens + vocab size)`` per known word."""
    model = CountModel.fit(docs, tokenizer=words)
    classes = _with_class_sum(model, model.words, col("freq"), "n_words").select(
        "label",
        log("prior").alias("bias"),
        (-_safe_log_count(col("n_words") + _vocabulary_size(model))).alias("per_known"),
    )
    return Scorer.build(
        classes, model.words.withColumn("weight", log1p("freq")), tokenizer=words
    )


def build_complement_scorer(docs: DataFrame) -> Scorer:
    """Train complement Naive Bayes, with no class prior.

    A class is scored by how unlikely the document's known words are in all other classes. Each
    estimate uses a similar amount of text, which suits imbalanced classes (Rennie et al., 2003).
    """
    model = CountModel.fit(docs, tokenizer=words)
    n_complement_words = coalesce(
        model.words.agg(F.sum("freq")).scalar(), lit(0)
    ) - col("n_words")
    classes = _with_class_sum(model, model.words, col("freq"), "n_words").select(
        "label",
        _safe_log_count(n_complement_words + _vocabulary_size(model)).alias(
            "per_known"
        ),
    )
    total_freq = col("overall")
    weights = with_totals(model.words, ["word"], overall=F.sum("freq")).withColumns(
        {
            "shared": -log1p(total_freq),
            "weight": log1p(total_freq) - log1p(total_freq - col("freq")),
        }
    )
    return Scorer.build(classes, weights, tokenizer=words)


def build_bernoulli_scorer(model: CountModel) -> Scorer:
    """Build a Bernoulli Naive Bayes scorer, which models both word presence and absence.

    The bias is the score of a document with no vocabulary words, and a word's weight replaces its
    absence term with its presence term. Scoring therefore only looks up the document's own words.
    """
    n_docs = col("n_docs")
    word_counts = _join_class_columns(model, model.classes, "n_docs")
    absence_adjustment = log1p(-col("freq") / (n_docs + 1))
    log_prob_all_absent = _vocabulary_size(model) * log1p(-1 / (n_docs + 2)) + col(
        "seen_absent"
    )
    classes = _with_class_sum(
        model, word_counts, absence_adjustment, "seen_absent"
    ).select(
        "label",
        (log("prior") + log_prob_all_absent).alias("bias"),
        (-log1p(n_docs)).alias("per_known"),
    )
    weights = word_counts.withColumn("weight", log1p("freq") - absence_adjustment)
    return Scorer.build(classes, weights, tokenizer=distinct_words)


def build_size_balanced_scorer(model: CountModel) -> Scorer:
    """Scale counts to the mean class size, so unknown words penalize all classes equally."""
    classes = with_totals(model.classes, [], mean_docs=avg("n_docs"))
    scaled_freq = col("freq") * col("mean_docs") / col("n_docs")
    return Scorer.build(
        classes.withColumns(
            {"bias": log("prior"), "per_token": -log(col("mean_docs") + 2)}
        ),
        _join_class_columns(model, classes, "n_docs", "mean_docs").withColumn(
            "weight", log1p(scaled_freq)
        ),
    )


def build_bigram_scorer(docs: DataFrame) -> Scorer:
    """Train the count model on unigrams and bigrams to capture phrases."""
    model = CountModel.fit(
        docs, tokenizer=lambda text: array_distinct(words_and_pairs(text))
    )
    return model.scorer(tokenizer=words_and_pairs)


def count_hashed_features(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Count by hash ``bucket`` instead of ``word``, for a fixed-size model with no vocabulary."""
    counts = count_words(
        docs,
        tokenizer=lambda text: array_distinct(hash_buckets(words(text), n_buckets)),
    )
    return counts.withColumnRenamed("word", "bucket")


def build_hashed_scorer(bucket_counts: DataFrame, n_buckets: int) -> Scorer:
    """Build a scorer from the output of :func:`count_hashed_features`."""
    model = CountModel(bucket_counts.withColumnRenamed("bucket", "word"))
    return model.scorer(
        tokenizer=lambda text: hash_buckets(scoring_tokens(text), n_buckets)
    )
