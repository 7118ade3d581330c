"""Score texts for toxicity after deobfuscating them with :mod:`wordprior.llm.deobfuscation`.

The model is a logistic regression on hashed features (``cues``): words, and word prefixes that act
as stems. Feature weights are sparse and non-negative, so an insult cannot be offset by padding it
with polite words. Only text length may have a negative weight, since long texts match more features
by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    log,
)

from wordprior.llm.deobfuscation import Deobfuscator, fit_character_model
from wordprior.llm.documents import deduplicate_by_key, sanitize_text, prepare_texts
from wordprior.llm.fitting import SparseRows, sample_labelled_docs, minimize, sigmoid
from wordprior.llm.hashing import Words, count_features, mix64
from wordprior.llm.ragged import RaggedArray
from wordprior.llm.tables import scratch_table
from wordprior.llm.tasks import Columns, map_partitions, iter_text_slices
from wordprior.llm.word_table import BATCH_BYTES, of_worker
from wordprior.workspace import materialize

THRESHOLD = 0.7
STEM_BYTES = (4, 5, 6, 7, 8)

_FEATURE_HASH_BITS = 40
_SATURATION_COUNT = 4
_MIN_LIFT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, sorted feature hashes (``cues``) and their ``weights``."""

    character_costs: Broadcast
    cues: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_features: int = 4_096,
        penalty: float = 0.25,
    ) -> ToxicityModel:
        """Fit the character model on all documents and the classifier on ``labels.toxic`` (0 or 1).

        The regression is trained on up to ``max_examples`` documents from
        :func:`sample_labelled_docs`, using the ``max_features`` features most strongly associated
        with toxicity in that sample. ``penalty`` is the L1 regularization strength. No features are
        selected unless both classes are present, and with no examples at all every score is 0.5.
        """
        texts = prepare_texts(docs)
        costs = docs.sparkSession.sparkContext.broadcast(fit_character_model(texts))

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row_slice, deobfuscated in _deobfuscate_texts(batch["text"], costs):
                    features, log_lengths = _extract_features(deobfuscated)
                    is_toxic = pc.greater(batch["label"][row_slice], 0)
                    yield batch["doc_id"][
                        row_slice
                    ], is_toxic, log_lengths, *features.to_lists()

        schema = "doc_id long, toxic boolean, length double, cue array<long>, value array<float>"
        sample = sample_labelled_docs(texts, labels, "toxic", max_examples)
        examples = scratch_table(map_partitions(sample, featurize, schema), "examples")
        metadata = (
            examples.select("doc_id", "toxic", "length").toArrow().sort_by("doc_id")
        )
        doc_ids, is_toxic, log_lengths = (
            column.to_numpy() for column in metadata.columns
        )

        doc_features = examples.select(
            "doc_id", "toxic", inline(arrays_zip("cue", "value"))
        )
        top_features = materialize(
            _select_top_features(doc_features, is_toxic, max_features)
        )
        matches = doc_features.join(broadcast(top_features), "cue").toArrow()
        matches = matches.sort_by([("doc_id", "ascending"), ("cue", "ascending")])
        hashes, col_indices = np.unique(matches["cue"].to_numpy(), return_inverse=True)
        row_indices = np.searchsorted(doc_ids, matches["doc_id"].to_numpy())
        matrix = SparseRows(
            RaggedArray.of_rows(col_indices, row_indices, len(doc_ids)),
            matches["value"].to_numpy(),
        )
        return cls(
            costs,
            hashes,
            *_fit_logistic_regression(
                matrix, len(hashes), log_lengths, is_toxic, penalty
            ),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty text."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, deobfuscated in _deobfuscate_texts(texts, self.character_costs):
                    yield pa.array(self._probabilities(deobfuscated))

        return toxicity(sanitize_text(text))

    def _probabilities(self, deobfuscated: pa.Array) -> np.ndarray:
        features, log_lengths = _extract_features(deobfuscated)
        col_indices = pc.index_in(
            features.columns.values, pa.array(self.cues)
        ).fill_null(len(self.cues))
        matrix = replace(
            features,
            columns=RaggedArray(col_indices.to_numpy(), features.columns.offsets),
        )
        feature_scores = matrix.dot(np.append(self.weights, 0))
        return sigmoid(feature_scores + self.length_weight * log_lengths + self.bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``).

    Malformed rows are handled as described in :mod:`wordprior.llm`.
    """
    scores = prepare_texts(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return documents scoring below ``threshold``, with all columns. Text is not shuffled."""
    return deduplicate_by_key(docs).filter(model.score(col("text")) < threshold)


def _get_deobfuscator(costs: Broadcast) -> Deobfuscator:
    return Deobfuscator(costs.value)


def _deobfuscate_texts(
    texts: pa.Array, costs: Broadcast
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield small chunks of deobfuscated texts, each with its row slice in the input."""
    for batch_slice in iter_text_slices(texts, BATCH_BYTES):
        deobfuscated = of_worker(_get_deobfuscator, costs).restore(texts[batch_slice])
        for row_slice in iter_text_slices(deobfuscated):
            yield slice(
                batch_slice.start + row_slice.start, batch_slice.start + row_slice.stop
            ), deobfuscated[row_slice]


def _extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's sublinear counts of hashed words and stems, and its log length."""
    words = Words.verbatim(texts)
    hash_groups = [words.hashes()]
    for n_bytes in STEM_BYTES:
        long_word_indices = np.flatnonzero(words.ends - words.starts > n_bytes)
        starts = words.starts[long_word_indices]
        stems = Words(
            words.texts,
            starts,
            starts + n_bytes,
            np.searchsorted(long_word_indices, words.offsets),
        )
        hash_groups.append(RaggedArray(mix64(stems.hashes().values), stems.offsets))
    hashes, counts = count_features(_FEATURE_HASH_BITS, *hash_groups)
    values = np.sqrt(np.minimum(counts, _SATURATION_COUNT), dtype=np.float32)
    return SparseRows(hashes, values), np.log1p(hash_groups[0].lengths)


def _select_top_features(
    doc_features: DataFrame, is_toxic: np.ndarray, max_features: int
) -> DataFrame:
    """Select the features most associated with toxicity, ranked by log-likelihood ratio."""
    base_rate = float(is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    llr = n_toxic * log(toxic_rate / base_rate) + n_clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return (
        doc_features.groupBy("cue")
        .agg(
            count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias("n_clean")
        )
        .filter(
            (n_toxic > 1)
            & (toxic_rate / (1 - toxic_rate) > _MIN_LIFT * base_rate / (1 - base_rate))
        )
        .filter(lit(not is_toxic.all()))
        .orderBy(llr.desc(), "cue")
        .limit(max_features)
        .select("cue")
    )


def _fit_logistic_regression(
    matrix: SparseRows,
    n_features: int,
    log_lengths: np.ndarray,
    is_toxic: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Return the feature weights, length weight and bias that minimize regularized log loss.

    Feature weights are parameterized as squares, which keeps them non-negative and makes the L1
    penalty differentiable.
    """
    mean_log_length = log_lengths.sum() / max(len(log_lengths), 1)
    dense_features = np.column_stack(
        [log_lengths - mean_log_length, np.ones(len(log_lengths))]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = params[:n_features]
        dense_weights = params[n_features:]
        logits = matrix.dot(sqrt_weights**2) + dense_features @ dense_weights
        errors = sigmoid(logits) - is_toxic
        loss = (
            np.logaddexp(0, logits).sum()
            - logits @ is_toxic
            + penalty * params @ params
        )
        gradient = np.append(
            2 * sqrt_weights * matrix.column_sums(errors, n_features),
            errors @ dense_features,
        )
        return loss, gradient + 2 * penalty * params

    *sqrt_weights, length_weight, bias = minimize(
        objective, np.append(np.full(n_features, 0.1), [0, 0])
    )
    return (
        np.square(sqrt_weights),
        length_weight,
        bias - mean_log_length * length_weight,
    )
