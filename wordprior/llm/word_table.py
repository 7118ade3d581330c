"""Cache expensive per-word transformations so they run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordprior.llm.ragged import RaggedArray, lengths_to_offsets

# Each batch scans the entire cache, so batches should not be much smaller than this.
BATCH_BYTES = 4 << 20
MAX_TABLE_BYTES = 48 << 20

Holder = TypeVar("Holder")
TranslateFunction = Callable[[list[str]], list[bytes] | list[str]]


@lru_cache(maxsize=1)
def of_worker(make: Callable[..., Holder], source: Hashable) -> Holder:
    """Return ``make(source)``, cached across the tasks of a worker process.

    Only the most recent result is retained, so a worker holds one word cache at a time.
    """
    return make(source)


class WordCache:
    """An Arrow-backed cache mapping each word to its translated bytes.

    When full, it evicts the newest quarter of its entries, since frequent words are seen early.
    """

    def __init__(self) -> None:
        self._known = pa.schema(
            {"word": pa.string(), "value": pa.binary()}
        ).empty_table()

    def replace(self, texts: pa.ListArray, translate: TranslateFunction) -> RaggedArray:
        """Concatenate each word list's translated bytes, calling ``translate`` on cache misses."""
        words = texts.flatten().cast(pa.string()).dictionary_encode()
        translated = RaggedArray.of_bytes(
            self._look_up(words.dictionary, translate).take(words.indices)
        )
        pa.default_memory_pool().release_unused()
        word_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
        return RaggedArray(translated.values, translated.offsets[word_offsets])

    def _look_up(
        self, distinct_words: pa.Array, translate: TranslateFunction
    ) -> pa.Array:
        while self._known.nbytes > MAX_TABLE_BYTES:
            self._known = self._known[: len(self._known) * 3 // 4]
        positions = pc.index_in(self._known["word"], distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        cached_values = self._known["value"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_values = pa.array(
            translate(new_words.to_numpy(False).tolist()), pa.binary()
        )
        if len(miss_indices):
            entries = pa.table([new_words, new_values], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, entries])
        values = pa.concat_arrays([*cached_values.chunks, new_values])
        return values.take(np.argsort(np.append(hit_indices, miss_indices)))
