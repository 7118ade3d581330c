"""Sorts the suffixes of a shard's texts using prefix-free parsing (Boucher et al., 2019).

A trigger is a short string whose rolling hash is divisible by a modulus. A phrase runs from the
start of one trigger to the end of the next. No phrase suffix that is longer than a trigger can then
be a proper prefix of another, so text suffixes can be compared by their phrase suffixes in the
dictionary, with ties broken by the parse suffixes that follow. Only the dictionary and the parse
are suffix-sorted, and both are small for repetitive text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wordprior.llm.hashing import rolling_hashes
from wordprior.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

TRIGGER_BYTES = 8
MODULUS = 32


@dataclass(frozen=True)
class PrefixFreeParse:
    """Texts encoded as a ``parse`` of ``dictionary`` ids; ``starts`` holds each phrase's offset."""

    dictionary: RaggedArray
    parse: RaggedArray
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: RaggedArray,
        trigger_bytes: int = TRIGGER_BYTES,
        modulus: int = MODULUS,
    ) -> PrefixFreeParse:
        """Split each text into phrases. The start and end of a text are also phrase boundaries."""
        hashes = (rolling_hashes(texts.values, trigger_bytes) >> 32).astype(np.uint32)
        triggers = np.flatnonzero(hashes % modulus == 0)
        text_ends = texts.offsets[np.searchsorted(texts.offsets, triggers, "right")]
        starts = np.union1d(
            triggers[triggers + trigger_bytes <= text_ends],
            texts.offsets[:-1][texts.lengths > 0],
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        next_starts = np.append(starts[1:], len(texts.values))[: len(starts)]
        lengths = (
            np.minimum(next_starts + trigger_bytes, texts.offsets[rows + 1]) - starts
        )

        phrases = RaggedArray(
            texts.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        encoded = phrases.to_binary().dictionary_encode()
        parse = RaggedArray.of_rows(encoded.indices.to_numpy(), rows, len(texts))
        return cls(RaggedArray.of_bytes(encoded.dictionary), parse, starts)

    def sort_suffixes(self, positions: np.ndarray) -> np.ndarray:
        """Argsort the suffixes starting at ``positions``. Each suffix stops at its text's end."""
        dictionary_ranks = suffix_ranks(self.dictionary)
        entry_offsets = self.dictionary.offsets[self.parse.values]
        parse_ranks = suffix_ranks(
            RaggedArray(dictionary_ranks[entry_offsets], self.parse.offsets)
        )
        tiebreak_ranks = np.append(parse_ranks, 0)
        tiebreak_ranks[self.parse.offsets] = 0

        phrase_indices = np.searchsorted(self.starts, positions, "right") - 1
        primary_ranks = dictionary_ranks[
            entry_offsets[phrase_indices] + positions - self.starts[phrase_indices]
        ]
        return np.argsort(
            primary_ranks.astype(np.int64) << 32 | tiebreak_ranks[phrase_indices + 1]
        )


def suffix_ranks(strings: RaggedArray) -> np.ndarray:
    """Return the 1-based inverse suffix array of a set of strings. Equal suffixes share a rank.

    Uses prefix doubling: suffixes are first sorted by as many symbols as fit in one integer. Each
    round then doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    n = len(strings.values)
    suffix_lengths = (
        strings.offsets[1:].repeat(strings.lengths) - np.arange(n)
    ).astype(np.int32)
    n_bits = (int(strings.values.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // n_bits
    symbols = np.concatenate(
        [strings.values.astype(np.int32) + 1, np.zeros(prefix_length, np.int32)]
    )
    keys = np.zeros(n, np.int64)
    for lookahead in range(prefix_length):
        keys <<= n_bits
        keys |= symbols[lookahead : lookahead + n] * (suffix_lengths > lookahead)

    ranks, tied = np.ones(n, np.int32), np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        prev_ranks = ranks[tied]
        is_group_start = run_start_mask(keys[order])
        ranks[tied] = (
            prev_ranks
            + _group_start_indices(is_group_start)
            - _group_start_indices(run_start_mask(prev_ranks))
        )
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (suffix_lengths[tied] >= prefix_length)]
        lookahead = ranks.take(tied + prefix_length, mode="clip") * (
            suffix_lengths[tied] > prefix_length
        )
        keys = ranks[tied].astype(np.int64) << 32 | lookahead
        prefix_length = 2 * prefix_length
    return ranks


def _group_start_indices(is_group_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.arange(len(is_group_start), dtype=np.int32) * is_group_start
    )
