"""Exact, batched BM25 retrieval over a whole corpus, using its own documents as queries.

Documents are hash-partitioned into shards by id, and each shard scores all its unused documents
against every query. A candidate is pruned only when an upper bound proves its score too low for the
ranking. Weights are fixed-point integers, so scores and bounds do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, pmod, xxhash64

from wordprior.llm.hashing import Words
from wordprior.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_budget,
)
from wordprior.llm.tables import scratch_table
from wordprior.llm.tasks import Columns, map_groups, map_partitions, iter_text_slices
from wordprior.llm.tokenizer import Vocabulary
from wordprior.llm.word_table import BATCH_BYTES
from wordprior.operators.joins import get_broadcast_budget, broadcast_within_budget
from wordprior.workspace import new_scratch_path

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

# Up to this many shards are queried in one job. Above it, pilot shards set a cutoff for the rest.
SHARDS_AT_ONCE = 48
_MIN_PILOTS = 12
_SHARDS_PER_PILOT = 64
# Compact the index at this fraction of its size, so all rewrites add about 50% to its storage.
_SHRINK_AT = 1 / 3

_UNITS_PER_POINT = 1 << 22
_TERM_BYTES = 16
# Terms shared by over this fraction of query-document pairs are cheaper in a dense matrix product.
_DENSE_SHARE = 1 / 200
_SCORES_AT_ONCE = 1 << 20
_CELLS_AT_ONCE = 1 << 18
_CELLS_IN_CACHE = 1 << 15
# A term's query list is copied in rows of this width, which is far cheaper than element by element.
_ROW_WIDTH = 8
_DOC_BITS = 32
_DOCUMENT_FIELDS = {"doc_ids": "<i8", "n_tokens": "<i8", "sizes": "<i8"}
_FIELDS = {
    **_DOCUMENT_FIELDS,
    "terms": "<i8",
    "offsets": "<i8",
    "cells": "<i4",
    "counts": "<i4",
}
# Each row holds a whole shard, so Parquet must check the row group size after every row.
_STORAGE = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Shard = dict[str, np.ndarray]
ScoredDocs = tuple[np.ndarray, np.ndarray]
ShardFunction = Callable[[Shard, np.ndarray], Columns]
Kept = TypeVar("Kept")


@dataclass(frozen=True)
class TermStatistics:
    """Corpus statistics for BM25. Lengths are in bytes and include a per-row overhead.

    ``shared`` holds the ``doc_freq`` of each ``term`` (a 64-bit hash) found in multiple documents.
    If it fits the broadcast budget, it is cached in ``in_memory``; otherwise lookups use a join.
    """

    shared: DataFrame
    in_memory: pa.Table | None
    n_docs: int
    n_bytes: int

    ROW_BYTES = 256

    @classmethod
    def gather(cls, texts: DataFrame) -> TermStatistics:
        """Compute document frequencies and corpus size over all texts."""
        partial_counts = map_partitions(
            texts.select("text"), _count_doc_frequencies, "term long, n long"
        )
        counts = partial_counts.groupBy("term").agg(F.sum("n").alias("doc_freq"))
        shared = scratch_table(counts.filter(F.col("doc_freq") > 1), "terms")
        fits_budget = shared.count() * _TERM_BYTES <= get_broadcast_budget(
            texts.sparkSession
        )
        size = octet_length("text") + cls.ROW_BYTES
        n_docs, n_bytes = texts.agg(count("*"), coalesce(F.sum(size), lit(0))).first()
        return cls(
            shared,
            shared.toArrow().sort_by("term") if fits_budget else None,
            n_docs,
            n_bytes,
        )

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of the given distinct corpus terms."""
        freq_table = self.in_memory
        if freq_table is None:
            terms_df = self.shared.sparkSession.createDataFrame(
                pa.table({"term": terms})
            )
            terms_df = broadcast_within_budget(terms_df, len(terms) * _TERM_BYTES)
            freq_table = (
                self.shared.join(terms_df, "term", "left_semi")
                .toArrow()
                .sort_by("term")
            )
        positions = _search_sorted(freq_table["term"].to_numpy(), terms)
        doc_freq = np.append(freq_table["doc_freq"].to_numpy(), 1)[positions]
        return np.log((self.n_docs + 1) / (doc_freq + 0.5))


class CorpusIndex:
    """Sharded term index of the corpus, on shared storage. Documents are numbered in id order."""

    def __init__(
        self,
        texts: DataFrame,
        stats: TermStatistics,
        vocabulary: Vocabulary,
        shard_bytes: int,
    ):
        self.n_shards = stats.n_bytes // shard_bytes + 1
        shards = map_groups(
            texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(self.n_shards))),
            "shard",
            lambda shard: _index_shard(shard.sort_by("doc_id"), vocabulary),
            _build_shard_schema(_FIELDS),
        )
        self._shards = _materialize_shards(shards)
        self._corpus = stats
        self._mean_size = stats.n_bytes / stats.n_docs

        metadata = self._shards.select("shard", *_DOCUMENT_FIELDS).toArrow()
        parts = dict(_deserialize_shards(metadata, _DOCUMENT_FIELDS))
        ids, n_tokens, sizes = (
            _concat_shard_field(parts, name) for name in _DOCUMENT_FIELDS
        )
        order = np.argsort(ids)
        self.doc_ids = ids[order]
        self.n_tokens = n_tokens[order]
        self.sizes = sizes[order]
        self._members = {
            shard_id: np.searchsorted(self.doc_ids, part["doc_ids"])
            for shard_id, part in parts.items()
        }

    def retain(self, doc_mask: np.ndarray) -> None:
        """Compact the index to the documents in ``doc_mask`` if that saves most of each scan."""
        stored_bytes = sum(self.sizes[docs].sum() for docs in self._members.values())
        if 0 < self.sizes[doc_mask].sum() <= _SHRINK_AT * stored_bytes:
            self._shards = self._apply(
                _filter_shard, doc_mask, _FIELDS, _FIELDS, _materialize_shards
            )
            members = {
                shard_id: docs[doc_mask[docs]]
                for shard_id, docs in self._members.items()
            }
            self._members = {
                shard_id: docs for shard_id, docs in members.items() if len(docs)
            }

    def weigh(self, docs: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Return each document's distinct terms and their BM25 weights in that document."""
        terms, counts = self._fetch(docs, "counts")
        unique_terms, term_idx = np.unique(terms.values, return_inverse=True)
        lengths = (self.sizes[docs] / self._mean_size)[terms.rows]
        return terms, _weights(
            self._corpus.rarity(unique_terms)[term_idx], counts.values, lengths
        )

    def rankings(
        self, seeds: np.ndarray, unused: np.ndarray, depth: int, length: int = 0
    ) -> Iterator[np.ndarray]:
        """Return the top-ranked ``unused`` documents per seed, using the seed's terms as the query.

        Each result is an exact prefix of the full ranking, either complete or at least ``depth``
        long. With many shards, a few pilot shards are ranked first to estimate a per-seed cutoff
        that about ``length`` documents in the corpus meet. The other shards then return every
        document that meets it, so the pilots only affect where a ranking is truncated.
        """
        shards = [
            docs for _, docs in sorted(self._members.items()) if unused[docs].any()
        ]
        if len(shards) <= SHARDS_AT_ONCE:
            return (docs for docs, _ in self._best(self._queries(seeds), unused, depth))

        n_pilots = max(len(shards) // _SHARDS_PER_PILOT, _MIN_PILOTS)
        rest_mask = unused.copy()
        rest_mask[np.concatenate(shards[:n_pilots])] = False
        queries = self._queries(seeds)
        pilot_mask = unused & ~rest_mask
        pilot_k = max(length * n_pilots // len(shards), depth)
        n_pilot_docs = pilot_mask.sum()
        # Top documents are unevenly distributed, so over-fetch from each pilot shard.
        pilot_results = self._best(
            queries, pilot_mask, max(2 * pilot_k // n_pilots + 4, depth)
        )
        pilot_top = [
            (docs[:pilot_k].copy(), scores[:pilot_k].copy())
            for docs, scores in pilot_results
        ]
        cutoffs = [
            (
                (0, -1)
                if len(docs) == n_pilot_docs < pilot_k
                else (self.doc_ids[docs[-1]], scores[-1])
            )
            for docs, scores in pilot_top
        ]
        return (
            _sort_by_score(*map(np.concatenate, zip(top, rest)))[0]
            for top, rest in zip(
                pilot_top, self._reaching(queries, rest_mask, np.array(cutoffs))
            )
        )

    def _best(
        self, queries: _QueryIndex, doc_mask: np.ndarray, depth: int
    ) -> Iterator[ScoredDocs]:
        """Merge each shard's top ``depth`` per query, truncated to the prefix known to be exact."""
        shard_fn = partial(queries.best, depth=depth)
        n_queries = queries.n_queries
        results = self._ask(shard_fn, doc_mask, {"rows": "<i4", "score": "<i8"})
        widths = [len(part["rows"]) // n_queries for part in results.values()]
        has_more = [doc_mask[self._members[n]].sum() > depth for n in results]
        last_idx = (np.cumsum(widths) - 1)[has_more]

        def trim_to_exact(docs: np.ndarray, scores: np.ndarray) -> ScoredDocs:
            if not len(last_idx):
                return docs, scores
            bound = scores[last_idx].max()
            mask = _meets_rank_cutoff(
                docs, scores, docs[last_idx][scores[last_idx] == bound].min(), bound
            )
            return docs[mask], scores[mask]

        return (
            _sort_by_score(*trim_to_exact(*hits))
            for hits in self._candidates(results, n_queries, sum(widths))
        )

    def _reaching(
        self, queries: _QueryIndex, doc_mask: np.ndarray, bars: np.ndarray
    ) -> Iterator[ScoredDocs]:
        """Yield the documents meeting each query's cutoff in ``bars``, batched to bound memory."""
        queries, n_queries = queries.sorted_by(bars[:, 1]), queries.n_queries
        fields = {
            "query": queries.askers.values.dtype.str,
            "rows": "<i4",
            "score": "<i8",
        }
        results = self._ask(partial(queries.reaching, bars=bars), doc_mask, fields)
        counts = sum(
            np.bincount(part["query"], minlength=n_queries) for part in results.values()
        )
        for batch in slice_by_budget(counts, _CELLS_AT_ONCE):
            parts = []
            for shard_id, part in results.items():
                hits = slice(*np.searchsorted(part["query"], [batch.start, batch.stop]))
                docs = self._members[shard_id][part["rows"][hits]]
                parts.append((part["query"][hits], docs, part["score"][hits]))
            query_ids, docs, scores = map(np.concatenate, zip(*parts))
            for hits in np.split(
                np.argsort(query_ids, kind="stable"), np.cumsum(counts[batch])[:-1]
            ):
                yield docs[hits], scores[hits]

    def _candidates(
        self, results: dict[int, Shard], n_queries: int, width: int
    ) -> Iterator[ScoredDocs]:
        """Yield each query's documents and scores from all shards, batched to bound memory."""
        for batch in slice_by_budget(np.full(n_queries, width), _CELLS_AT_ONCE):
            rows, scores = (
                [part[name].reshape(n_queries, -1)[batch] for part in results.values()]
                for name in ("rows", "score")
            )
            docs = np.hstack(
                [self._members[shard_id][idx] for shard_id, idx in zip(results, rows)]
            )
            yield from zip(docs, np.hstack(scores))

    def _queries(self, seeds: np.ndarray) -> _QueryIndex:
        [terms] = self._fetch(seeds)
        order = np.argsort(terms.values)
        query_ids = np.argsort(terms.lengths)
        run_starts = np.flatnonzero(run_start_mask(terms.values[order]))
        unique_terms = terms.values[order[run_starts]]
        query_freq = np.diff(run_starts, append=len(order))
        dtype = np.min_scalar_type(len(seeds) + _ROW_WIDTH)
        columns = np.argsort(query_ids).astype(dtype).repeat(terms.lengths)[order]
        del terms, order

        offsets = lengths_to_offsets(-(-query_freq // _ROW_WIDTH))
        padded = np.tile(np.arange(_ROW_WIDTH, dtype=dtype) + len(seeds), offsets[-1])
        padded[concat_ranges(offsets[:-1] * _ROW_WIDTH, query_freq)] = columns
        postings = RaggedArray(padded.reshape(-1, _ROW_WIDTH), offsets)
        return _QueryIndex(
            query_ids,
            unique_terms,
            self._corpus.rarity(unique_terms),
            postings,
            self._mean_size,
        )

    def _fetch(self, docs: np.ndarray, *more: str) -> list[RaggedArray]:
        """Fetch each document's distinct terms, plus any posting fields named in ``more``."""
        doc_mask = np.zeros(len(self.doc_ids), bool)
        doc_mask[docs] = True
        fields = {
            name: _FIELDS[name] for name in ("doc_ids", "offsets", "terms", *more)
        }
        input_fields = fields | {"cells": _FIELDS["cells"]}
        parts = self._ask(
            partial(_get_row_terms, more=more), doc_mask, fields, input_fields
        )
        postings_by_doc = {
            doc_id: [part[name][start:end] for name in ("terms", *more)]
            for part in parts.values()
            for doc_id, start, end in zip(
                part["doc_ids"], part["offsets"], part["offsets"][1:]
            )
        }
        columns = zip(*(postings_by_doc[doc_id] for doc_id in self.doc_ids[docs]))
        return [
            RaggedArray(np.concatenate(col), lengths_to_offsets([*map(len, col)]))
            for col in columns
        ]

    def _ask(
        self,
        shard_fn: ShardFunction,
        doc_mask: np.ndarray,
        fields: dict,
        input_fields: dict = _FIELDS,
    ) -> dict[int, Shard]:
        """Run :meth:`_apply` and collect the results to the driver, keyed by shard id."""
        # Arrow would otherwise hold on to the previous results' memory alongside the new results.
        pa.default_memory_pool().release_unused()
        results = self._apply(
            shard_fn, doc_mask, fields, input_fields, lambda rows: rows.toArrow()
        )
        return dict(_deserialize_shards(results, fields))

    def _apply(
        self,
        shard_fn: ShardFunction,
        doc_mask: np.ndarray,
        fields: dict,
        input_fields: dict,
        action: Callable[[DataFrame], Kept],
    ) -> Kept:
        """Apply ``shard_fn`` to each shard's rows in ``doc_mask`` and run ``action`` on the output.

        Only ``input_fields`` are read from the shards; ``fields`` describes the output.
        """
        row_masks = {
            shard_id: np.packbits(doc_mask[docs])
            for shard_id, docs in self._members.items()
        }
        shard_ids = [shard_id for shard_id, mask in row_masks.items() if mask.any()]
        shards = self._shards.filter(
            F.col("shard").between(min(shard_ids), max(shard_ids))
        )
        request = self._shards.sparkSession.sparkContext.broadcast(
            (shard_fn, row_masks)
        )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            fn, masks = request.value
            for batch in batches:
                for shard_id, shard in _deserialize_shards(batch, input_fields):
                    if len(rows := np.flatnonzero(np.unpackbits(masks[shard_id]))):
                        yield _serialize_shard(shard_id, fn(shard, rows), fields)

        result = action(
            map_partitions(
                shards.select("shard", *input_fields),
                process_partition,
                _build_shard_schema(fields),
            )
        )
        request.destroy()
        return result


@dataclass(frozen=True)
class _QueryIndex:
    """Inverted index over a batch of queries, mapping sorted ``terms`` to the queries using them.

    ``numbers`` maps each score column to its query id. ``askers`` holds each term's posting list of
    score columns, in fixed-width rows padded with out-of-range column indices.
    """

    numbers: np.ndarray
    terms: np.ndarray
    rarity: np.ndarray
    askers: RaggedArray
    mean_size: float

    @property
    def n_queries(self) -> int:
        """The number of queries."""
        return len(self.numbers)

    def sorted_by(self, keys: np.ndarray) -> _QueryIndex:
        """Return a copy with the score columns sorted by a per-query key."""
        query_ids = np.argsort(keys)
        column_map = np.arange(
            self.n_queries + _ROW_WIDTH, dtype=self.askers.values.dtype
        )
        column_map[: self.n_queries] = np.argsort(query_ids)[self.numbers]
        postings = RaggedArray(column_map[self.askers.values], self.askers.offsets)
        return replace(self, numbers=query_ids, askers=postings)

    def best(self, shard: Shard, rows: np.ndarray, depth: int) -> Columns:
        """Return each query's top ``depth`` rows and scores, descending. Lower rows win ties."""
        depth = min(depth, len(rows))
        min_scores = np.zeros(self.n_queries)
        top_keys = np.full((self.n_queries, depth), len(rows))
        for positions, queries, scores in self._scores(shard, rows, min_scores):
            candidates = np.flatnonzero(scores.max(axis=0) >= min_scores[queries])
            for batch in np.array_split(
                candidates, len(candidates) * len(positions) // _CELLS_IN_CACHE + 1
            ):
                keys = (
                    scores.take(batch, axis=1).astype(np.int64) * -len(rows)
                    + positions[:, None]
                )
                keys = np.hstack([top_keys[queries[batch]], keys.T.copy()])
                keys.partition(depth - 1)
                top_keys[queries[batch]] = keys[:, :depth]
                min_scores[queries[batch]] = -(keys[:, depth - 1] // len(rows))
        scores, positions = np.divmod(np.sort(top_keys), len(rows))
        return rows[positions], -scores

    def reaching(self, shard: Shard, rows: np.ndarray, bars: np.ndarray) -> Columns:
        """Return the query, row and score of all pairs meeting the query's cutoff, sorted by query.

        Each cutoff in ``bars`` is the ``doc_id`` and score of the last document to include.
        """
        doc_ids, hits = shard["doc_ids"][rows], []
        cutoff_ids = bars[:, 0]
        min_scores = bars[:, 1].astype(float)
        for positions, queries, scores in self._scores(shard, rows, min_scores):
            row_idx, col_idx = np.divmod(
                np.flatnonzero(scores >= min_scores[queries]), len(queries)
            )
            positions = positions[row_idx]
            queries = queries[col_idx]
            hit_scores = scores[row_idx, col_idx]
            mask = _meets_rank_cutoff(
                doc_ids[positions], hit_scores, cutoff_ids[queries], min_scores[queries]
            )
            hits.append((queries[mask], rows[positions[mask]], hit_scores[mask]))
        columns = [*map(np.concatenate, zip(*hits))]
        order = np.argsort(columns[0])
        return [column[order] for column in columns]

    def _scores(
        self, shard: Shard, rows: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[Columns]:
        """Yield blocks of positions in ``rows``, queries that may reach ``min_scores``, and scores.

        Rare terms are summed for every pair. Common terms are added only if their upper bound over
        the block could reach the threshold. The caller may raise ``min_scores`` between blocks.
        """
        rare_terms, rare_weights, common_terms, common_weights = self._weigh(
            shard, rows
        )
        query_matrix = np.zeros((len(common_terms), self.n_queries + _ROW_WIDTH))
        for indicator, term in zip(query_matrix, common_terms):
            indicator[self.askers[term].ravel()] = 1
        upper_bounds = common_weights.sum(axis=1)
        for positions, sums in self._rare_sums(
            rare_terms, rare_weights, np.argsort(-upper_bounds)
        ):
            is_candidate = (
                sums.max(axis=0) + upper_bounds[positions].max()
                >= min_scores[self.numbers]
            )
            # Low-cutoff columns come first. While most are candidates, slicing beats fancy indexing.
            prefix_len = lengths_to_offsets(np.where(is_candidate, 1, -1)).argmax()
            for columns in slice(prefix_len), prefix_len + np.flatnonzero(
                is_candidate[prefix_len:]
            ):
                scores = common_weights[positions] @ query_matrix[:, columns]
                scores += sums[:, columns]
                yield positions, self.numbers[columns], scores

    def _weigh(
        self, shard: Shard, rows: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray, np.ndarray, np.ndarray]:
        """Return per-row rare terms and weights, then common terms and their weight matrix."""
        postings = _get_posting_indices(shard, rows)
        positions = _search_sorted(self.terms, shard["terms"])
        is_queried = positions >= 0
        term_idx = shard["cells"][postings.values]
        matched = np.flatnonzero(is_queried[term_idx])
        positions = positions[is_queried]
        docs = postings.rows[matched]
        terms = (np.cumsum(is_queried) - 1)[term_idx[matched]]
        counts = shard["counts"][postings.values[matched]]
        lengths = shard["sizes"][rows]
        weights = _weights(
            self.rarity[positions][terms], counts, (lengths / self.mean_size)[docs]
        )

        query_freq = (
            self.askers.offsets[positions + 1] - self.askers.offsets[positions]
        ) * _ROW_WIDTH
        n_pairs = np.bincount(terms, minlength=len(positions)) * query_freq
        is_common = (
            n_pairs
            > _DENSE_SHARE * len(rows) * self.n_queries + len(rows) + self.n_queries
        )
        dense = np.flatnonzero(is_common[terms])
        sparse = np.flatnonzero(~is_common[terms])
        common_weights = np.zeros((len(rows), is_common.sum()))
        common_weights[docs[dense], (np.cumsum(is_common) - 1)[terms[dense]]] = weights[
            dense
        ]
        rare_terms = RaggedArray.of_rows(
            positions[terms[sparse]], docs[sparse], len(rows)
        )
        return rare_terms, weights[sparse], positions[is_common], common_weights

    def _rare_sums(
        self, terms: RaggedArray, weights: np.ndarray, order: np.ndarray
    ) -> Iterator[ScoredDocs]:
        """Yield blocks of rows in ``order`` with their per-column sums. Blocks share one buffer."""
        lengths = terms.lengths[order]
        postings = concat_ranges(terms.offsets[order], lengths)
        bounds = lengths_to_offsets(lengths).tolist()
        term_idx = terms.values[postings]
        weights = weights[postings]
        starts = self.askers.offsets[term_idx]
        row_counts = self.askers.offsets[term_idx + 1] - starts
        ends = lengths_to_offsets(row_counts)[bounds]
        repeats = row_counts * _ROW_WIDTH
        width = self.n_queries + _ROW_WIDTH
        block = np.empty((min(_SCORES_AT_ONCE // width + 1, len(order)), width))
        for batch in slice_by_budget(np.diff(ends) + width, _SCORES_AT_ONCE):
            span = slice(bounds[batch.start], bounds[batch.stop])
            index_lists = np.split(
                concat_ranges(starts[span], row_counts[span]),
                ends[batch][1:] - ends[batch.start],
            )
            for sums, indices, start, end in zip(
                block, index_lists, bounds[batch], bounds[1:][batch]
            ):
                columns = self.askers.values.take(indices, axis=0).ravel()
                sums[:] = np.bincount(
                    columns, weights[start:end].repeat(repeats[start:end]), width
                )
            yield order[batch], block[: len(index_lists), : self.n_queries]


def _meets_rank_cutoff(
    docs: np.ndarray,
    scores: np.ndarray,
    cutoff_doc: np.ndarray,
    cutoff_score: np.ndarray,
) -> np.ndarray:
    """Return a mask of documents ranked at or above ``cutoff_doc``, which has ``cutoff_score``."""
    return (scores > cutoff_score) | ((scores == cutoff_score) & (docs <= cutoff_doc))


def _sort_by_score(docs: np.ndarray, scores: np.ndarray) -> ScoredDocs:
    """Sort by descending score, then document. Two single-key sorts are faster than a lexsort."""
    order = np.argsort(-scores)
    scores = scores[order]
    keys = np.sort(run_start_mask(scores).cumsum() << _DOC_BITS | docs[order])
    return keys & (1 << _DOC_BITS) - 1, scores


def _weights(idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute fixed-point BM25 term weights. Document ``lengths`` are relative to the mean."""
    length_norm = K1 * (1 - B + B * lengths)
    return np.rint(
        idf * counts * ((K1 + 1) * _UNITS_PER_POINT) / (counts + length_norm)
    )


def _count_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes of each text's distinct words, and their term frequencies."""
    words = Words.folded(texts).hashes()
    encoded = pa.array(words.values.view(np.int64)).dictionary_encode()
    keys, counts = np.unique(
        words.rows << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    terms = encoded.dictionary.to_numpy()[keys & (1 << 32) - 1]
    return RaggedArray.of_rows(terms, keys >> 32, len(words)), counts


def _count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts in (batch["text"] for batch in batches if len(batch)):
        terms = [
            _count_terms(texts[rows])[0].values for rows in iter_text_slices(texts)
        ]
        yield np.unique(np.concatenate(terms), return_counts=True)


def _index_shard(shard: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    texts = shard["text"]
    terms, counts = zip(
        *(_count_terms(texts[rows]) for rows in iter_text_slices(texts))
    )
    chunks = [texts[rows] for rows in iter_text_slices(texts, BATCH_BYTES)]
    unique_terms, term_idx = np.unique(
        np.concatenate([part.values for part in terms]), return_inverse=True
    )
    arrays = (
        shard["doc_id"].to_numpy(),
        np.concatenate([vocabulary.encode(chunk).lengths for chunk in chunks]),
        pc.binary_length(texts).to_numpy().astype(np.int64) + TermStatistics.ROW_BYTES,
        unique_terms,
        lengths_to_offsets(np.concatenate([part.lengths for part in terms])),
        term_idx,
        np.concatenate(counts),
    )
    return _serialize_shard(shard["shard"][0].as_py(), arrays, _FIELDS)


def _get_posting_indices(shard: Shard, rows: np.ndarray) -> RaggedArray:
    """Return each row's indices into the shard's ``cells`` and ``counts``."""
    lengths = np.diff(shard["offsets"])[rows]
    return RaggedArray(
        concat_ranges(shard["offsets"][rows], lengths), lengths_to_offsets(lengths)
    )


def _get_row_terms(shard: Shard, rows: np.ndarray, more: Sequence[str]) -> Columns:
    postings = _get_posting_indices(shard, rows)
    terms = shard["terms"][shard["cells"][postings.values]]
    extra_columns = (shard[name][postings.values] for name in more)
    return shard["doc_ids"][rows], postings.offsets, terms, *extra_columns


def _filter_shard(shard: Shard, rows: np.ndarray) -> Columns:
    """Filter the shard to ``rows`` and drop terms that are no longer referenced."""
    postings = _get_posting_indices(shard, rows)
    used_terms, term_idx = np.unique(
        shard["cells"][postings.values], return_inverse=True
    )
    doc_columns = (shard[name][rows] for name in _DOCUMENT_FIELDS)
    counts = shard["counts"]
    return (
        *doc_columns,
        shard["terms"][used_terms],
        postings.offsets,
        term_idx,
        counts[postings.values],
    )


def _materialize_shards(shards: DataFrame) -> DataFrame:
    path = new_scratch_path(shards.sparkSession, "index")
    shards.write.options(**_STORAGE).parquet(path)
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


def _search_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    positions = np.searchsorted(sorted_array[:-1], values)
    return np.where(sorted_array[positions] == values, positions, -1)


def _build_shard_schema(fields: dict) -> str:
    return ", ".join(["shard long", *(f"`{name}` binary" for name in fields)])


def _serialize_shard(
    shard_id: int, arrays: Sequence[np.ndarray], fields: dict
) -> Columns:
    """Serialize a shard as one row holding its id and the raw bytes of each array."""
    typed_arrays = zip(arrays, fields.values(), strict=True)
    return [
        [shard_id],
        *([array.astype(dtype, copy=False).tobytes()] for array, dtype in typed_arrays),
    ]


def _deserialize_shards(
    rows: pa.RecordBatch | pa.Table, fields: dict
) -> Iterator[tuple[int, Shard]]:
    for row, shard_id in enumerate(rows["shard"].to_pylist()):
        buffers = {name: rows[name][row].as_buffer() for name in fields}
        yield shard_id, {
            name: np.frombuffer(buffers[name], dtype) for name, dtype in fields.items()
        }


def _concat_shard_field(shards: dict[int, Shard], name: str) -> np.ndarray:
    return np.concatenate([shard[name] for shard in shards.values()])
