"""Corpus profiling, feature ranking and class similarity for the training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wordprior.functions.scores import class_at, round_score
from wordprior.functions.text import words
from wordprior.operators.corpus import union_with_key
from wordprior.operators.groups import top_n_per_group, with_totals
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel
from wordprior.operators.scorer import Scorer
from wordprior.workspace import materialize

_GAIN_DECIMALS = 9


def profile_corpus(docs: DataFrame) -> DataFrame:
    """Return line and id counts, line lengths and vocabulary statistics for each class.

    ``n_rare`` counts words that occur in exactly one of the class's lines, and ``n_exclusive``
    counts words that occur in no other class.
    """
    word_counts = with_totals(
        CountModel.fit(docs).words, ["word"], n_classes=count("*")
    )
    vocabulary_stats = word_counts.groupBy("label").agg(
        count("*").alias("n_distinct"),
        count_if(col("freq") == 1).alias("n_rare"),
        count_if(col("n_classes") == 1).alias("n_exclusive"),
    )
    id_counts = docs.groupBy("label").agg(count_distinct("doc_id").alias("n_ids"))
    count_cols = ["n_lines", "n_ids", "n_words", "n_distinct", "n_rare", "n_exclusive"]
    return (
        _compute_line_length_stats(docs)
        .join(id_counts, "label")
        .join(vocabulary_stats, "label", "left")
        .fillna(0, count_cols)
        .select("label", *count_cols, "median_words", "max_words")
    )


def _compute_line_length_stats(docs: DataFrame) -> DataFrame:
    """Return the line count and the total, median and maximum line length for each class.

    The exact median is computed from a histogram with one row per distinct length.
    """
    length = col("length")
    n_lines = col("n_lines")
    histogram = docs.groupBy("label", size(words(col("text"))).alias("length")).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("label").orderBy("length")
    )
    lower_median = F.min(when(2 * col("so_far") >= n_lines, length))
    upper_median = F.min(when(2 * col("so_far") > n_lines, length))
    return (
        with_totals(
            histogram.withColumn("so_far", cumulative_count),
            ["label"],
            n_lines=F.sum("count"),
        )
        .groupBy("label", "n_lines")
        .agg(
            F.sum(length * col("count")).alias("n_words"),
            (lower_median / 2 + upper_median / 2).alias("median_words"),
            F.max(length).cast("long").alias("max_words"),
        )
    )


def _build_contingency_table(model: CountModel) -> DataFrame:
    """Return each observed (class, word) pair with ``n_docs``, ``word_docs`` and ``total_docs``."""
    word_counts = with_totals(model.words, ["word"], word_docs=F.sum("freq"))
    return word_counts.join(broadcast_if_small(model.classes), "label")


def rank_words_by_chi_square(model: CountModel, n: int = 20) -> DataFrame:
    """Return the top ``n`` over-represented words per class, ranked by ``chi_square``."""
    # Use decimals: count products can overflow 64 bits, and their difference must keep its sign.
    freq, n_docs, word_docs, total_docs = (
        col(name).cast("decimal(18, 0)")
        for name in ("freq", "n_docs", "word_docs", "total_docs")
    )
    excess = (freq * total_docs - n_docs * word_docs).cast("double")
    marginal_product = (
        "double(n_docs) * (total_docs - n_docs) * word_docs * (total_docs - word_docs)"
    )
    chi_square = try_divide(
        col("total_docs") * F.pow("excess", 2), expr(marginal_product)
    )
    candidates = (
        _build_contingency_table(model)
        .withColumn("excess", excess)
        .filter(col("excess") > 0)
        .select(
            "label",
            "word",
            col("freq").alias("doc_freq"),
            chi_square.alias("chi_square"),
        )
    )
    order_by = [round_score(col("chi_square")).desc(), col("word")]
    top_words = top_n_per_group(candidates, ["label"], order_by, n)
    return top_words.select("label", "place", "word", "doc_freq", "chi_square")


def rank_words_by_information_gain(model: CountModel, n: int) -> DataFrame:
    """Return the top ``n`` words by information gain, with their ``rank`` and ``gain``.

    The gain is the mutual information between word presence and class, in nats. Classes in which a
    word never occurs all contribute the same ratio, so they are summed in one term and need no rows.
    """
    freq, n_docs = col("freq"), col("n_docs")
    word_docs = col("word_docs")
    total_docs = col("total_docs")

    def mutual_info_term(
        joint_count: Column, class_count: Column, feature_count: Column
    ) -> Column:
        lift = joint_count / class_count * (total_docs / feature_count)
        return when(joint_count > 0, joint_count / total_docs * log(lift)).otherwise(
            0.0
        )

    present_term = mutual_info_term(freq, n_docs, word_docs)
    absent_term = mutual_info_term(n_docs - freq, n_docs, total_docs - word_docs)
    other_class_docs = total_docs - F.sum(n_docs)
    gain = F.sum(present_term + absent_term) + mutual_info_term(
        other_class_docs, other_class_docs, total_docs - word_docs
    )
    top_words = (
        _build_contingency_table(model)
        .groupBy("word", "word_docs", "total_docs")
        .agg(gain.alias("gain"))
        .select((-F.round("gain", _GAIN_DECIMALS)).alias("order"), "word", "gain")
        .orderBy("order", "word")
        .limit(n)
    )
    return (
        top_words.agg(
            sort_array(collect_list(struct(*top_words.columns))).alias("ranking")
        )
        .select(posexplode("ranking").alias("position", "entry"))
        .select((col("position") + 1).alias("rank"), "entry.word", "entry.gain")
    )


def class_similarity(model: CountModel) -> DataFrame:
    """Return the vocabulary overlap and word-count cosine similarity for each pair of classes.

    Both come from multiplying the class-by-word matrix by its transpose, once with binary values and
    once with counts. The scorer does this with one lookup per entry, avoiding a self-join on word.
    """
    matrices = {
        "presence": model.counts.withColumn("weight", lit(1.0)),
        "counts": model.counts.withColumn("weight", col("freq").cast("double")),
    }
    entries = union_with_key(matrices, "matrix")
    is_word = col("word").isNotNull()
    classes = entries.filter(~is_word).select("matrix", "label")
    dot_products = materialize(
        Scorer.build(classes, entries.filter(is_word), ["matrix"])
        .multiply(entries.withColumnRenamed("weight", "value"), ["matrix", "label"])
        .select("*", posexplode("scores").alias("slot", "product"))
        .groupBy(
            col("label").alias("label_a"),
            class_at(col("slot"))["label"].alias("label_b"),
        )
        .pivot("matrix", list(matrices))
        .sum("product")
    )

    def get_class_norms(suffix: str) -> DataFrame:
        return dot_products.filter(col("label_a") == col("label_b")).select(
            f"label_{suffix}",
            col("presence").alias(f"size_{suffix}"),
            sqrt("counts").alias(f"norm_{suffix}"),
        )

    return (
        dot_products.filter(col("label_a") < col("label_b"))
        .join(get_class_norms("a"), "label_a")
        .join(get_class_norms("b"), "label_b")
        .select(
            "label_a",
            "label_b",
            col("presence").cast("long").alias("n_shared"),
            expr("try_divide(presence, size_a + size_b - presence)").alias("jaccard"),
            expr("try_divide(counts, norm_a * norm_b)").alias("cosine"),
        )
    )
