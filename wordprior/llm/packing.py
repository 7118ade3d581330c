"""Pack lexically related documents into the same training sequences using BM25 retrieval.

Each seed document's window is filled with the highest-scoring unused documents in the corpus. A
batch of seeds queries all index shards in one pass, and documents are then assigned in seed order.
A seed whose retrieved neighbours were used by earlier seeds is retried in the next pass. A document
that overflows the window is split; its remainder returns to the unused pool and is prioritized as a
seed. Once the remaining documents fit in one shard, they are packed from a single index. Only the
last window can be partially filled.

The cost scales with the number of windows times the number of documents. The driver holds a few
numbers per document but no text, and writes pieces to storage as they are assigned.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from wordprior.llm.documents import attach, prepare_texts
from wordprior.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_budget,
)
from wordprior.llm.retrieval import CorpusIndex, TermStatistics
from wordprior.llm.tasks import Columns, map_partitions, iter_text_chunks
from wordprior.llm.tokenizer import ID_TYPE, Vocabulary
from wordprior.llm.word_table import BATCH_BYTES
from wordprior.workspace import new_scratch_path

# These limits bound memory use per pass. Unassigned documents carry over to the next pass.
SEEDS_PER_PASS = 1 << 12
SEED_BYTES_PER_PASS = 32 << 20
CANDIDATES_PER_PASS = 1 << 22
# Buffered pieces are flushed to shared storage after a pass once they reach this count.
PIECES_PER_WRITE = 1 << 15

_SEQUENCE_BITS = 32
_PIECES = (
    "doc_id long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Split all documents into pieces that fill sequences of ``window`` tokens.

    Every token belongs to exactly one piece. A shard holds about ``shard_bytes`` of text, and terms
    are 64-bit word hashes. Score ties are broken by ascending id. A null or empty text encodes to
    just the end token; see :mod:`wordprior.llm` for how other malformed rows are handled.

    Returns one row per piece with its ``doc_id``, ``start`` in the document, ``length``, the
    document's ``doc_tokens``, a ``sequence_id``, its ``offset`` in that sequence, and its token
    ``ids`` as little-endian unsigned 32-bit integers. Sequence ids increase in packing order, and
    sequences that share the upper 32 bits of their id hold about ``shard_bytes`` of token ids.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    term_stats = TermStatistics.gather(texts)
    if not term_stats.n_docs:
        return spark.createDataFrame([], _PIECES)
    index = CorpusIndex(texts, term_stats, vocabulary, shard_bytes)
    pieces_path = new_scratch_path(spark, "pieces")
    for pieces in _pack_documents(index, window, shard_bytes):
        spark.createDataFrame(pieces).coalesce(1).write.mode("append").parquet(
            pieces_path
        )
    pieces_by_doc = (
        spark.read.parquet(pieces_path)
        .groupBy("doc_id")
        .agg(
            collect_list(struct("start", "length", "sequence_id", "offset")).alias(
                "pieces"
            )
        )
    )
    return map_partitions(
        attach(texts, pieces_by_doc, "inner"),
        lambda batches: (
            _pack_chunk(chunk, vocabulary)
            for chunk in iter_text_chunks(batches, BATCH_BYTES)
        ),
        _PIECES,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and ``ids`` padded to ``window``."""
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
    )


class InvertedIndex:
    """In-memory posting lists for one shard."""

    def __init__(self, terms: RaggedArray, weights: np.ndarray):
        order = np.argsort(terms.values)
        self._docs = terms.rows[order]
        self._weights = weights[order]
        is_term_start = run_start_mask(terms.values[order])
        self._bounds = np.append(np.flatnonzero(is_term_start), len(order))
        posting_list_ids = np.empty(len(order), np.int32)
        posting_list_ids[order] = np.cumsum(is_term_start) - 1
        self._lists = RaggedArray(posting_list_ids, terms.offsets)

    def neighbours(self, seed: int, unused_mask: np.ndarray) -> np.ndarray:
        """Rank unused documents by descending BM25 score, using the seed's terms as the query."""
        starts = self._bounds[self._lists[seed]]
        postings = concat_ranges(starts, self._bounds[self._lists[seed] + 1] - starts)
        scores = np.bincount(
            self._docs[postings], self._weights[postings], len(unused_mask)
        )
        unused_docs = np.flatnonzero(unused_mask)
        return unused_docs[np.argsort(-scores[unused_docs], kind="stable")]


class _PackingState:
    """Buffers consecutive pieces and tracks each document's remaining tokens in ``left``."""

    def __init__(self, index: CorpusIndex, window: int):
        self.left = index.n_tokens.copy()
        self._index = index
        self._window = window
        self._position = 0
        self._pieces = array("q")

    @property
    def n_pieces(self) -> int:
        """The number of buffered pieces that have not been flushed."""
        return len(self._pieces) // 3

    def take(self, doc: int, n_tokens: int) -> None:
        """Append a document's next ``n_tokens`` tokens, splitting at window boundaries."""
        while n_tokens:
            length = min(n_tokens, self._window - self._position % self._window)
            self._pieces.extend(
                (doc, self._index.n_tokens[doc] - self.left[doc], length)
            )
            self.left[doc] -= length
            self._position, n_tokens = self._position + length, n_tokens - length

    def fill(self, seed: int, ranking: np.ndarray) -> bool:
        """Fill a window from the seed's ranking.

        Returns False and assigns nothing if the ranked documents have too few unused tokens.
        """
        capacity = -self.left[seed] % self._window
        candidates = ranking[(self.left[ranking] > 0) & (ranking != seed)]
        if self.left[candidates].sum() < capacity:
            return False
        self.take(seed, self.left[seed])
        for doc in candidates:
            if capacity <= 0:
                break
            capacity -= self.left[doc]
            self.take(doc, self.left[doc] - max(-capacity, 0) % self._window)
        return True

    def hand_over(self, sequences_per_shard: int) -> pa.Table:
        """Flush the buffer, returning each piece's position in its document and sequence."""
        docs, starts, lengths = np.frombuffer(self._pieces, np.int64).reshape(-1, 3).T
        self._pieces, start_position = array("q"), self._position - lengths.sum()
        sequences, offsets = np.divmod(
            start_position + lengths_to_offsets(lengths)[:-1], self._window
        )
        shards, sequences = np.divmod(sequences, sequences_per_shard)
        sequence_ids = (shards << _SEQUENCE_BITS) + sequences
        return pa.table(
            [self._index.doc_ids[docs], starts, lengths, sequence_ids, offsets],
            ["doc_id", "start", "length", "sequence_id", "offset"],
        )


def _pack_documents(
    index: CorpusIndex, window: int, shard_bytes: int
) -> Iterator[pa.Table]:
    """Assign all tokens to sequences and yield the pieces in batches.

    When many seeds fail to fill their windows, the next pass uses fewer seeds with longer rankings.
    A single seed gets as many candidates as a window has tokens, so it can only fail at the end.
    """
    state = _PackingState(index, window)
    n_seeds = SEEDS_PER_PASS
    remaining = state.left
    sequences_per_shard = shard_bytes // (window * ID_TYPE.itemsize) + 1
    while index.sizes[remaining > 0].sum() > shard_bytes and remaining.sum() >= window:
        pending_docs = np.flatnonzero(remaining)
        seeds = pending_docs[
            np.argsort(
                remaining[pending_docs] == index.n_tokens[pending_docs], kind="stable"
            )
        ]
        seeds = seeds[: min(n_seeds, remaining.sum() // window)]
        seeds = seeds[next(slice_by_budget(index.sizes[seeds], SEED_BYTES_PER_PASS))]
        if remaining.sum() - remaining[seeds[0]] < -remaining[seeds[0]] % window:
            break
        index.retain(remaining > 0)
        shard_depth = (
            max(CANDIDATES_PER_PASS // index.n_shards, window) // len(seeds) + 1
        )
        ranking_length = CANDIDATES_PER_PASS // len(seeds)
        n_filled = sum(
            map(
                state.fill,
                seeds,
                index.rankings(seeds, remaining > 0, shard_depth, ranking_length),
            )
        )
        n_seeds = min(n_filled * 3 // 2 + 1, SEEDS_PER_PASS)
        if state.n_pieces >= PIECES_PER_WRITE:
            yield state.hand_over(sequences_per_shard)

    pending_docs = np.flatnonzero(remaining)
    if len(pending_docs):
        local_index = InvertedIndex(*index.weigh(pending_docs))
        for doc, _, length in _fill_windows(
            local_index, remaining[pending_docs].tolist(), window
        ):
            state.take(pending_docs[doc], length)
    if state.n_pieces:
        yield state.hand_over(sequences_per_shard)


def _pack_chunk(chunk: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    ids = vocabulary.encode(chunk["text"])
    doc_idx = np.arange(len(chunk)).repeat(chunk["pieces"].value_lengths().to_numpy())
    starts, lengths, sequence_ids, offsets = map(
        np.asarray, chunk["pieces"].flatten().flatten()
    )
    piece_tokens = RaggedArray(
        ids.values[concat_ranges(ids.offsets[doc_idx] + starts, lengths)],
        lengths_to_offsets(lengths),
    )
    doc_ids = chunk["doc_id"].take(doc_idx)
    return (
        doc_ids,
        starts,
        lengths,
        ids.lengths[doc_idx],
        sequence_ids,
        offsets,
        piece_tokens.to_binary(),
    )


def _fill_windows(
    index: InvertedIndex, n_tokens: list[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Fill windows in order, yielding ``(doc, start, length)`` for each piece."""
    unused_mask = np.ones(len(n_tokens), bool)
    capacity, seed, neighbours = 0, 0, None
    for _ in n_tokens:
        if capacity and neighbours is None:
            neighbours = iter(index.neighbours(seed, unused_mask))
        doc = int(next(neighbours) if capacity else unused_mask.argmax())
        start = 0
        unused_mask[doc] = False
        while start < n_tokens[doc]:
            if not capacity:
                capacity, seed, neighbours = window, doc, None
            length = min(capacity, n_tokens[doc] - start)
            yield doc, start, length
            start = start + length
            capacity = capacity - length
