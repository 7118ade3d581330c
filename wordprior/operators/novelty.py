"""Novelty detection for documents that belong to none of the trained classes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, log1p, try_divide

from wordprior.functions.text import distinct_words
from wordprior.operators.joins import broadcast_if_small
from wordprior.operators.model import CountModel, explode_features
from wordprior.operators.scorer import Scorer
from wordprior.workspace import materialize_with_metrics


def novelty(model: CountModel, docs: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``novelty`` score, which is high when no class fits the document.

    Each class is compared with a background distribution over all training and input documents.
    Novelty is the negative mean log-likelihood ratio, per distinct word, of an equal mixture of the
    best class and the background to the background alone. Words that are common everywhere are
    therefore neutral, while words that are common only in the input count against every class. The
    score is at most ln 2, and null for a text without words.
    """
    input_counts = docs.select(explode_features(), lit(1).alias("freq"))
    pooled = model.counts.select("word", "freq").union(input_counts).groupBy("word")
    background, [total_docs] = materialize_with_metrics(
        pooled.agg(F.sum("freq").alias("overall")), F.max("overall")
    )
    lift = col("freq") / col("n_docs") * total_docs / col("overall")
    weights = (
        model.words.join(
            broadcast_if_small(model.classes.select("label", "n_docs")), "label"
        )
        .join(background, "word")
        .withColumn("weight", log1p(lift))
    )
    scorer = Scorer.build(
        model.classes.select("label"), weights, tokenizer=distinct_words
    )
    novelty_score = F.round(
        math.log(2) - try_divide(array_max("scores"), "n_tokens"), 9
    )
    return scorer.score_rows(docs).select(
        *docs.drop("text").columns, novelty_score.alias("novelty")
    )
