"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, but containment can be estimated
from a one-sided MinHash: each of an item's smallest shingle hashes occurs in the document with a
probability equal to the containment. Items are partitioned by shingle count. Each partition uses a
bottom-k sketch with k greater than the number of shingles its largest item is allowed to miss, so
an item that reaches the threshold always has enough sketch hashes in the document to become a
candidate. Candidates are then verified by exact shingle comparison.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    md5,
    row_number,
    shiftright,
    struct,
    to_json,
    unhex,
)

from wordprior.llm.documents import attach, sanitize_text, prepare_texts
from wordprior.llm.hashing import Words, shingle_hashes
from wordprior.llm.ragged import RaggedArray, run_start_mask
from wordprior.llm.tasks import Columns, map_text_chunks
from wordprior.operators.joins import broadcast_if_small
from wordprior.workspace import materialize

_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_SPARE_HASHES = 3
_TEMPLATE_ITEM_THRESHOLD = 16
_FILTER_WORDS_PER_HASH = 64
_MAX_FILTER_WORDS = 1 << 21


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find document-item pairs whose shingle containment is at least ``threshold``.

    Containment is the fraction of the item's shingles that occur in the document. ``items`` has an
    integer ``item_id`` and a ``text``. Words are lowercased runs of letters and digits, so layout
    and punctuation do not affect matching. In scripts without spaces, each character is a word.
    An item shorter than a shingle is treated as one shingle and matches wherever its words appear
    consecutively; an item without words never matches. Duplicate item rows count once. Different
    texts with the same id, or a null id, are searched for separately. See :mod:`wordprior.llm` for
    how malformed documents are handled.

    Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and ``containment``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = prepare_texts(docs)
    items = materialize(
        items.select(
            col("item_id").cast("long"), sanitize_text(col("text")).alias("text")
        )
        .distinct()
        .withColumn("item", unhex(md5(to_json(struct("item_id", "text")))))
    )
    hash_items = partial(_hash_item_shingles, width=shingle_words)
    shingles = materialize(
        map_text_chunks(items, hash_items, "item binary, hash long, width long")
    )
    widths = shingles.agg(collect_set("width")).first()[0] or [shingle_words]
    sketches = materialize(_build_sketches(shingles, threshold))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(sketches)
    )

    def hash_documents(chunk: pa.RecordBatch) -> Columns:
        return _hash_document_shingles(chunk, widths, bloom_filter.value)

    candidates = (
        map_text_chunks(texts, hash_documents, "doc_id long, hash long")
        .join(broadcast_if_small(sketches), "hash")
        .groupBy("doc_id", "item", "n_needed")
        .count()
        .filter(col("count") >= col("n_needed"))
        .join(broadcast_if_small(items), "item")
        .groupBy("doc_id")
        .agg(collect_list(struct("item_id", "text")).alias("items"))
    )
    overlaps = map_text_chunks(
        attach(texts, candidates, "inner"),
        partial(_count_shared_shingles, width=shingle_words),
        "doc_id long, item_id long, n_shingles long, n_shared long",
    )
    n_missing = col("n_shingles") - col("n_shared")
    return overlaps.filter(
        n_missing <= _max_missing_shingles(col("n_shingles"), threshold)
    ).withColumn("containment", col("n_shared") / col("n_shingles"))


def _max_missing_shingles(n_shingles: Column, threshold: float) -> Column:
    """Return how many of an item's shingles a document can miss and still reach the threshold."""
    return floor(n_shingles * (1 - threshold) + 1e-9)


def _build_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return a row per ``item`` and sketch ``hash``; a candidate must match ``n_needed`` of them.

    Shingles shared by many items, such as those of a question template, are ranked last, since
    each would join all of those items to every document that contains it.
    """
    frequent_hashes = (
        shingles.groupBy("hash").count().filter(col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    ranked = shingles.join(broadcast_if_small(frequent_hashes), "hash", "left").select(
        "item",
        "hash",
        count("*").over(item_window).alias("size"),
        row_number()
        .over(item_window.orderBy(asc_nulls_first("count"), "hash"))
        .alias("rank"),
    )
    partition_bound = F.pow(lit(2), ceil(log2("size")))
    sketch_size = least(
        "size", _max_missing_shingles(partition_bound, threshold) + _SPARE_HASHES
    )
    return ranked.filter(col("rank") <= sketch_size).select(
        "item",
        "hash",
        (sketch_size - _max_missing_shingles(col("size"), threshold)).alias("n_needed"),
    )


def _build_bloom_filter(sketches: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets one bit per sketch hash.

    The size is capped at 16 MB. Saturating the filter only raises the false positive rate.
    """
    n_words = min(
        1 << (sketches.count() * _FILTER_WORDS_PER_HASH).bit_length(), _MAX_FILTER_WORDS
    )
    nonzero_words = (
        sketches.groupBy(shiftright("hash", 6).bitwiseAND(n_words - 1).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _words(texts: pa.Array) -> Words:
    return Words.folded(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _hash_item_shingles(chunk: pa.RecordBatch, width: int) -> Columns:
    """Return each item's distinct shingle hashes and their width, which is less for short items."""
    word_hashes = _words(chunk["text"]).hashes()
    widths = np.clip(word_hashes.lengths, 1, width)
    results = []
    for item_width in np.unique(widths).tolist():
        rows, hashes = _distinct_shingles(word_hashes, item_width)
        results.append(
            (rows[widths[rows] == item_width], hashes[widths[rows] == item_width])
        )
    rows, hashes = map(np.concatenate, zip(*results))
    return chunk["item"].take(rows), hashes, widths[rows]


def _hash_document_shingles(
    chunk: pa.RecordBatch, widths: list[int], bloom_filter: np.ndarray
) -> Columns:
    """Return each document's distinct shingle hashes, of all widths, that pass the Bloom filter."""
    word_hashes = _words(chunk["text"]).hashes()
    results = (_distinct_shingles(word_hashes, width, bloom_filter) for width in widths)
    rows, hashes = map(np.concatenate, zip(*results))
    return chunk["doc_id"].take(rows), hashes


def _distinct_shingles(
    word_hashes: RaggedArray, width: int, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct pairs of row index and shingle hash, applying ``bloom_filter`` if given."""
    shingles = shingle_hashes(word_hashes, width)
    rows = shingles.rows
    hashes = shingles.values.view(np.int64)
    if bloom_filter is not None:
        hits = np.flatnonzero(
            bloom_filter[hashes >> 6 & len(bloom_filter) - 1] >> (hashes & 63) & 1
        )
        rows, hashes = rows[hits], hashes[hits]
    order = np.lexsort((hashes, rows))
    order = order[run_start_mask(rows[order], hashes[order])]
    return rows[order], hashes[order]


def _count_shared_shingles(chunk: pa.RecordBatch, width: int) -> Columns:
    """Count each candidate item's distinct shingles and how many of them occur in the document."""

    def iter_shingles(words: list[bytes], width: int) -> zip:
        return zip(*(words[offset:] for offset in range(width)))

    items = chunk["items"].flatten()
    doc_indices = chunk["items"].value_parent_indices()
    doc_words = _words(chunk["text"])
    item_words = _words(items.field("text"))
    n_shingles, n_shared = [], []
    for row, n_items in enumerate(chunk["items"].value_lengths().to_pylist()):
        candidates = [item_words.of_text(len(n_shingles) + i) for i in range(n_items)]
        widths = [min(len(words), width) for words in candidates]
        item_shingles = [
            set(iter_shingles(words, item_width))
            for words, item_width in zip(candidates, widths)
        ]
        doc_shingles = chain.from_iterable(
            iter_shingles(doc_words.of_text(row), item_width)
            for item_width in set(widths)
        )
        shared_shingles = set().union(*item_shingles).intersection(doc_shingles)
        n_shingles += map(len, item_shingles)
        n_shared += (len(shingles & shared_shingles) for shingles in item_shingles)
    return (
        chunk["doc_id"].take(doc_indices),
        items.field("item_id"),
        n_shingles,
        n_shared,
    )
