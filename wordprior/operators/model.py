"""Train a count-based naive Bayes model and derive probabilities from its counts.

With N training documents, Nc of them in a class and df of those containing a word::

    prior(class)      = Nc / N
    prob(word, class) = (df + 1) / (Nc + 2)
    score(class)      = ln prior + the sum of ln prob over every token of the document

A token that is unseen in a class has df 0, even if it is unseen in every class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    try_divide,
    when,
)

from wordprior.functions.arrays import explode_literals
from wordprior.functions.text import Tokenizer, distinct_words, scoring_tokens
from wordprior.operators.groups import sum_columns, with_totals
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.scorer import Scorer, ParamGrid
from wordprior.workspace import materialize, materialize_with_metrics


def explode_features(tokenizer: Tokenizer = distinct_words) -> Column:
    """Explode ``text`` into one ``word`` row per feature, plus a null row to count the document."""
    return explode(concat(array(lit(None)), tokenizer(col("text")))).alias("word")


def count_words(
    docs: DataFrame, by: Sequence[str] = (), tokenizer: Tokenizer = distinct_words
) -> DataFrame:
    """Compute :class:`CountModel` counts in one scan and one shuffle with map-side aggregation."""
    return (
        docs.filter(col("label").isNotNull())
        .select(*by, "label", explode_features(tokenizer))
        .groupBy("word", "label", *by)
        .agg(count("*").alias("freq"))
        .select(*by, "label", "word", "freq")
    )


def merge_word_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``freq`` over rows with the same ``by`` columns, class and word."""
    return counts.groupBy(*by, "label", "word").agg(*sum_columns("freq"))


def count_docs_per_class(docs: DataFrame) -> DataFrame:
    """Compute ``n_docs`` per label without reading the ``text`` column."""
    return (
        docs.filter(col("label").isNotNull())
        .groupBy("label")
        .agg(count("*").alias("n_docs"))
    )


def with_priors(class_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total_docs`` and the unsmoothed ``prior`` to a table of ``n_docs`` per class."""
    with_totals_df = with_totals(class_counts, by, total_docs=F.sum("n_docs"))
    return with_totals_df.withColumn("prior", try_divide("n_docs", "total_docs"))


def word_probability(
    doc_freq: Column, n_docs: Column, alpha: Column | float = 1.0
) -> Column:
    """Return the smoothed probability of a word found in ``doc_freq`` of a class's ``n_docs``."""
    return (doc_freq + alpha) / (n_docs + 2 * alpha)


def _with_class_terms(classes: DataFrame, alpha: Column | float = 1.0) -> DataFrame:
    """Add each class's log prior as ``bias`` and unseen-word log probability as ``per_token``."""
    unseen_prob = word_probability(lit(0), col("n_docs"), alpha)
    return classes.withColumns({"bias": log("prior"), "per_token": log(unseen_prob)})


@dataclass(frozen=True)
class CountModel:
    """A trained model, stored as a distributed table of counts.

    ``counts`` has ``label``, ``word`` and ``freq``: the number of documents in the class that
    contain the word or, where ``word`` is null, the class's total document count. Counts are
    additive, so models can be merged and corrected by summing. With ``by`` columns, which must not
    be null, the table holds one model per group, and all of them are trained and scored together.
    """

    counts: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        by: Sequence[str] = (),
        tokenizer: Tokenizer = distinct_words,
    ) -> CountModel:
        """Train on ``label`` and ``text``, counting duplicate rows and ignoring unlabeled ones."""
        return cls(materialize(count_words(docs, by, tokenizer)), tuple(by))

    @cached_property
    def classes(self) -> DataFrame:
        """A materialized table of ``label``, ``n_docs``, ``total_docs`` and ``prior`` per class."""
        n_docs = col("freq").alias("n_docs")
        class_counts = self.counts.filter(col("word").isNull()).select(
            *self.by, "label", n_docs
        )
        if self.by:
            return materialize(with_priors(class_counts, self.by))
        class_counts, [total] = materialize_with_metrics(class_counts, F.sum("n_docs"))
        total = lit(total).cast(class_counts.schema["n_docs"].dataType)
        return class_counts.withColumns(
            {"total_docs": total, "prior": col("n_docs") / total}
        )

    @property
    def sizes(self) -> DataFrame:
        """The number of training documents, ``n_train``, per ``by`` group."""
        n_train = coalesce(F.sum("n_docs"), lit(0))
        return self.classes.groupBy(*self.by).agg(n_train.alias("n_train"))

    @property
    def total_docs(self) -> Column:
        """The number of training documents of a single model, as a scalar subquery."""
        return self.sizes.scalar()

    @property
    def words(self) -> DataFrame:
        """``label``, ``word`` and ``freq`` for each observed pair of class and word."""
        word_counts = self.counts.filter(col("word").isNotNull())
        return word_counts.select(*self.by, "label", "word", "freq")

    def plus(self, counts: DataFrame) -> CountModel:
        """Return a new model with ``counts`` added to the existing counts."""
        combined_counts = self.counts.select(*counts.columns).unionByName(counts)
        return CountModel(
            materialize(merge_word_counts(combined_counts, self.by)), self.by
        )

    def probabilities(self) -> DataFrame:
        """Return ``n_docs``, ``prior``, ``doc_freq`` and ``prob`` for each class and word.

        The row with a null ``word`` holds the class's fallback probability for unseen words.
        """
        doc_freq = when(col("word").isNull(), 0).otherwise(col("freq"))
        prob = word_probability(doc_freq, col("n_docs"))
        return (
            self.counts.join(broadcast_if_small(self.classes), [*self.by, "label"])
            .withColumns({"doc_freq": doc_freq, "prob": prob})
            .drop("freq", "total_docs")
        )

    def scorer(
        self,
        alpha: Column | float = 1.0,
        tokenizer: Tokenizer = scoring_tokens,
        classes: DataFrame | None = None,
    ) -> Scorer:
        """Build a scorer for this model with smoothing strength ``alpha``.

        Every token contributes the unseen-word log probability, and a seen word's weight is its
        log-probability gain over that baseline. Pass ``classes`` to override :attr:`classes`, for
        example to add columns or change priors.
        """
        return Scorer.build(
            _with_class_terms(self.classes if classes is None else classes, alpha),
            self.words.withColumn("weight", log1p(col("freq") / alpha)),
            self.by,
            tokenizer,
        )

    def classes_for(self, param_grid: ParamGrid) -> DataFrame:
        """Replicate :attr:`classes` for each value in ``param_grid``."""
        return self.classes.withColumn(
            param_grid.key, explode_literals(param_grid.values)
        )

    def scorer_for(
        self,
        param_grid: ParamGrid,
        alpha: Column | float = 1.0,
        classes: DataFrame | None = None,
    ) -> Scorer:
        """Like :meth:`scorer`, but store raw counts that ``param_grid`` converts into weights."""
        classes = self.classes_for(param_grid) if classes is None else classes
        counts = self.words.withColumn("weight", col("freq").cast("double"))
        return Scorer.build(
            _with_class_terms(classes, alpha), counts, settings=param_grid
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the best class per ``doc_id``. Reuse a :meth:`scorer` for repeated calls."""
        return self.scorer().predict(docs)


def fit_subsets(
    docs: DataFrame, key: str, subsets: Mapping[object, Column]
) -> tuple[Scorer, DataFrame]:
    """Train one model per document subset and return a shared scorer and each one's ``n_train``.

    ``subsets`` maps each value of the new ``key`` column to a filter condition. Each text is
    tokenized once, and a word's counts for all subsets share one row of the lookup table.
    """
    subset_flags = {
        f"in_subset_{i}": condition for i, condition in enumerate(subsets.values())
    }
    counts = materialize(
        docs.filter(col("label").isNotNull())
        .withColumns(subset_flags)
        .select("label", *subset_flags, explode_features())
        .groupBy("word", "label")
        .agg(array(*map(count_if, subset_flags)).alias("freqs"))
    )
    scorer = build_multi_model_scorer(counts, key, list(subsets))
    return scorer, scorer.rosters.rows.select(
        key, col("classes.total_docs")[0].alias("n_train")
    )


def build_multi_model_scorer(counts: DataFrame, key: str, values: Sequence) -> Scorer:
    """Build a scorer with one model per value of ``key``, from the counts in the ``freqs`` array.

    A model with no training documents produces null scores.
    """
    param_grid = ParamGrid(key, values, "log1p({0})")
    is_class_row = col("word").isNull()
    class_counts = (
        counts.filter(is_class_row)
        .select("label", posexplode("freqs").alias("layer", "n_docs"))
        .select(param_grid.value_at(col("layer")).alias(key), "label", "n_docs")
    )
    weights = counts.filter(~is_class_row).withColumns(
        {"freq": array_max("freqs"), "weight": col("freqs").cast("array<double>")}
    )
    return Scorer.build(
        _with_class_terms(with_priors(class_counts, [key])),
        weights,
        settings=param_grid,
    )
