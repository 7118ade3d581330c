"""Tokenize text on executors using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wordprior.llm.ragged import RaggedArray
from wordprior.llm.word_table import WordCache, of_worker

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 100
_WORD_DELIMITER = " \x7f "
_PROBE_TEXT = "  It's 12 o'clock.\tTwo  spaces ,\r\n\nthen \u0301\xe9\x0b中文\x0c! "


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Load and broadcast a tokenizer JSON file. Only the driver needs access to the file."""
        definition = Path(path).read_text(encoding="utf-8")
        largest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, largest_id)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text without truncation, appending ``end_id`` and no other special token."""
        ids = of_worker(_CachingEncoder, self.definition.value).encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids) + 1))


class _CachingEncoder:
    """Encoder that caches token ids per word when the tokenizer ignores whitespace.

    Most words in a corpus are repeats, so this is several times faster than encoding full texts.
    Whitespace-sensitive tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str):
        # Avoid oversubscribing CPUs: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            all(len(token.content.split()) == 1 for token in added_tokens)
            and len(self._ids(_WORD_DELIMITER)) == ID_TYPE.itemsize
            and self._ids(_PROBE_TEXT) == b"".join(map(self._ids, _PROBE_TEXT.split()))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._by_word:
            packed = self._words.replace(
                pc.ascii_split_whitespace(texts), self._ids_of_each
            )
        else:
            packed = RaggedArray.of_bytes(
                pa.array(map(self._ids, texts.to_pylist()), pa.binary())
            )
        return RaggedArray(
            packed.values.view(ID_TYPE), packed.offsets // ID_TYPE.itemsize
        )

    def _ids(self, text: str) -> bytes:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID_TYPE).tobytes()

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        """Encode words in delimiter-joined batches, or individually on a delimiter collision."""
        results = []
        delimiter = self._ids(_WORD_DELIMITER)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            segments = self._ids(_WORD_DELIMITER.join(batch)).split(delimiter)
            is_aligned = not any(
                len(segment) % ID_TYPE.itemsize for segment in segments
            )
            results += (
                segments
                if is_aligned and len(segments) == len(batch)
                else map(self._ids, batch)
            )
        return results
