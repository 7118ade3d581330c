"""Vectorized 64-bit hashing of words and shingles, without creating a Python object for each."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordprior.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# The golden ratio as a 64-bit fraction, and the multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` values. High bits are best mixed."""
    n_windows = len(values) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.full(len(values) + 1, _HASH_BASE, np.uint64)
    np.cumprod(prefix_sums, out=prefix_sums)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = np.full(n_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    np.cumprod(hashes, out=hashes)
    hashes *= prefix_sums[width:] - prefix_sums[:n_windows]
    return hashes


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII, non-word characters with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch as byte ranges of ``texts.values``, grouped by text via ``offsets``."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        return cls._find(RaggedArray.of_bytes(texts), _NOT_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase runs of letters and digits."""
        return cls._find(RaggedArray.of_bytes(fold_case(texts)), _ALPHANUMERIC)

    @classmethod
    def _find(cls, texts: RaggedArray, is_word_byte: np.ndarray) -> Words:
        in_word = is_word_byte.take(texts.values)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def of_text(self, row: int) -> list[bytes]:
        """Return the words of the text at index ``row``."""
        data = self.texts.values.data
        word_slice = slice(self.offsets[row], self.offsets[row + 1])
        bounds = zip(self.starts[word_slice].tolist(), self.ends[word_slice].tolist())
        return [bytes(data[start:end]) for start, end in bounds]

    def hashes(self) -> RaggedArray:
        """Hash each word, reading eight bytes at a time, and group the hashes by text."""
        lengths = self.ends - self.starts
        n_lanes = (lengths + 7) >> 3
        lane_idx = concat_ranges(np.zeros_like(n_lanes), n_lanes)
        byte_offsets = np.repeat(self.starts, n_lanes) + 8 * lane_idx
        excess_bits = 8 * np.maximum(
            byte_offsets + 8 - np.repeat(self.ends, n_lanes), 0
        )

        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))[byte_offsets]
        lane_hashes = mix64(
            mix64(lanes << excess_bits.view(np.uint64)) + lane_idx.view(np.uint64)
        )
        sums = np.add.reduceat(lane_hashes, lengths_to_offsets(n_lanes)[:-1])
        return RaggedArray(mix64(sums + lengths.view(np.uint64)), self.offsets)


def shingle_hashes(symbols: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` symbols in each row. Shorter rows produce no hashes."""
    starts = symbols.windows(width)
    return RaggedArray(
        mix64(rolling_hashes(symbols.values, width)[starts.values]), starts.offsets
    )


def count_features(
    n_bits: int, *hash_arrays: RaggedArray
) -> tuple[RaggedArray, np.ndarray]:
    """Truncate hashes to ``n_bits`` and return each row's sorted distinct values and counts."""
    keys = [
        hashes.rows << n_bits | (hashes.values >> 64 - n_bits).view(np.int64)
        for hashes in hash_arrays
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        RaggedArray.of_rows(
            keys & (1 << n_bits) - 1, keys >> n_bits, len(hash_arrays[0])
        ),
        counts,
    )
