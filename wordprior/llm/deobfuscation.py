"""Restore words obfuscated by leetspeak, letter spacing or character repetition.

Obfuscation is modelled as a noisy channel. Each character of a token has a few candidate decodings,
each with a cost for the obfuscation it assumes. Viterbi decoding finds the most likely path through
this lattice under a character language model of the corpus. Decoding a letter as itself has no
channel cost, so ordinary text is preserved. The output is lowercase words joined by single spaces.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordprior.llm.hashing import fold_case
from wordprior.llm.tasks import sum_counts
from wordprior.llm.word_table import WordCache

# Maps digits and special characters to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel cost of each type of obfuscation, in nats.
SUBSTITUTION_COST = 2.0
DOUBLING_COST = 7.0
ELONGATION_COST = 1.0
SEPARATOR_COST = 2.0
SPACING_COST = 0.3
# Spaced-out letters usually form a single word, but may be adjacent to a one-letter word.
SPACED_BOUNDARY_COST = 6.0
# A special character at the start or end of a word is more often punctuation than a letter.
EDGE_PUNCTUATION_COST = 2.0
# A digit attached to a word, or a special character inside one, is rare in unobfuscated text.
STRAY_CHAR_COST = 9.0

ORDER = 4
# One word boundary symbol, a to z, and five hash buckets for all other letters.
N_SYMBOLS = 32

_BOUNDARY_SYMBOL = 0
_N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)
_SMOOTHING = 8.0

_INVISIBLE_CHAR_PATTERN = r"\p{Cf}"
_SPACED_TEXT_PATTERN = r"(^|\s)\S {1,3}\S {1,3}\S(\s|\pP|$)"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)\S(?: {1,3}\S(?!\w)){2,}")
_PLAIN_WORD_PATTERN = re.compile(r"([^\W\d_]+)[.,:;?]*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1")

DecodingCandidate = tuple[str, tuple[int, ...], float]


def fit_character_model(texts: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on all texts, smoothing each order towards the next lower one.

    Returns the negative log probability, in nats, of each symbol given ``ORDER - 1`` prior symbols.
    """
    counts = sum_counts(texts, _extract_ngrams, N_SYMBOLS**ORDER).reshape(
        [N_SYMBOLS] * ORDER
    )
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        probs = (order_counts + _SMOOTHING * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return -np.log(probs).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes texts with a character language model, caching the result for each distinct token."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs.data
        self._tokens = WordCache()

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely unobfuscated form of each text."""
        texts = pc.utf8_lower(
            pc.replace_substring_regex(texts, _INVISIBLE_CHAR_PATTERN, "")
        )
        is_spaced = pc.match_substring_regex(texts, _SPACED_TEXT_PATTERN)
        joined = [
            _SPACED_LETTERS_PATTERN.sub(_join_spaced_letters, text)
            for text in texts.filter(is_spaced).to_pylist()
        ]
        tokenized = pc.utf8_split_whitespace(
            pc.replace_with_mask(texts, is_spaced, pa.array(joined, texts.type))
        )
        restored = self._tokens.replace(
            tokenized, lambda tokens: list(map(self._decode, tokens))
        )
        return pc.ascii_rtrim(restored.to_binary().cast(pa.string()), " ")

    def _decode(self, token: str) -> str:
        """Viterbi-decode a token and return the resulting words, each followed by a space."""
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(token)
        if plain_match and not _REPEATED_CHAR_PATTERN.search(token):
            return plain_match[1] + " "

        costs = self._costs
        states = {_BOUNDARY_SYMBOL: (0.0, None)}
        for candidates in _build_lattice(token):
            next_states = {}
            for prev_context, (path_cost, backpointer) in states.items():
                for text, symbols, cost in candidates:
                    context = prev_context
                    cost += path_cost
                    for symbol in symbols:
                        if symbol or context:
                            ngram = context * N_SYMBOLS + symbol
                            cost += costs[ngram]
                            context = symbol and ngram % _N_CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (text, backpointer)
            states = next_states

        segments = []
        backpointer = states[_BOUNDARY_SYMBOL][1]
        while backpointer:
            text, backpointer = backpointer
            segments.append(text)
        return "".join(word + " " for word in "".join(reversed(segments)).split())


def _join_spaced_letters(spaced: re.Match) -> str:
    """Join spaced-out characters into one token so the decoder can choose the word boundaries."""
    return "_".join(spaced[0].split())


def _encode_letter(letter: str) -> int:
    return ord(letter) - ord("a") + 1 if letter.isascii() else 27 + ord(letter) % 5


def _extract_ngrams(texts: pa.Array) -> np.ndarray:
    """Encode each symbol and its context as an n-gram id. Contexts stop at the start of a word."""
    code_points = np.frombuffer(
        " ".join([*fold_case(texts).to_pylist(), ""]).encode("utf-32-le"), "<i4"
    )
    is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
    symbols = (code_points - (ord("a") - 1)) * is_latin
    non_ascii_idx = np.flatnonzero(code_points > 127)
    symbols[non_ascii_idx] = 27 + code_points[non_ascii_idx] % 5

    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != _BOUNDARY_SYMBOL
        ngrams += prev_symbols * in_word * N_SYMBOLS**lag
    return ngrams[ngrams != _BOUNDARY_SYMBOL]


def _build_lattice(token: str) -> list[tuple[DecodingCandidate, ...]]:
    """Return the candidates for each run of identical characters, then a final word boundary."""
    runs = [(char, len(list(run))) for char, run in groupby(token)]
    if not any(char.isalpha() for char, _ in runs):
        return []
    is_spaced = len(token) > 4 and token[1] == token[3] and not token[1].isalnum()
    alnum_idx = [i for i, (char, _) in enumerate(runs) if char.isalnum()]
    lattice = []
    for i, (char, length) in enumerate(runs):
        if is_spaced and char == token[1]:
            is_outer = i <= alnum_idx[0] + 1 or i >= alnum_idx[-1] - 1
            lattice.append(
                (
                    _boundary_candidate(0.0 if is_outer else SPACED_BOUNDARY_COST),
                    ("", (), SPACING_COST),
                )
            )
        else:
            lattice.append(
                _get_candidates(char, min(length, 3), alnum_idx[0] < i < alnum_idx[-1])
            )
    return [*lattice, (_boundary_candidate(0.0),)]


def _boundary_candidate(cost: float) -> DecodingCandidate:
    return " ", (_BOUNDARY_SYMBOL,), cost


@lru_cache(1 << 14)
def _get_candidates(
    char: str, length: int, is_inner: bool
) -> tuple[DecodingCandidate, ...]:
    """Return the ``(text, symbols, cost)`` candidates for ``char`` repeated ``length`` times."""
    letters = char if char.isalpha() else LEETSPEAK.get(char, "")
    if char.isalpha():
        candidates, cost = [], 0.0
    elif not letters:
        return (
            (_boundary_candidate(0.0), ("", (), SEPARATOR_COST))
            if is_inner
            else (_boundary_candidate(0.0),)
        )
    elif is_inner or char.isdigit():
        candidates, cost = [
            _boundary_candidate(STRAY_CHAR_COST * length)
        ], SUBSTITUTION_COST
    else:
        candidates, cost = [
            _boundary_candidate(0.0)
        ], SUBSTITUTION_COST + EDGE_PUNCTUATION_COST * length**2
    repetition_cost = DOUBLING_COST if length == 2 else ELONGATION_COST
    return *candidates, *(
        (
            letter * n_letters,
            (_encode_letter(letter),) * n_letters,
            cost + repetition_cost * (n_letters < length),
        )
        for letter in letters
        for n_letters in range(1, length + 1)
    )
