"""Tokenisers that convert a text column into an array of features.

Text is not trimmed, case-folded or normalised unless the function's name says so.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

Tokenizer = Callable[[Column], Column]

# Word separators: space, tab, LF, CR and form feed. Vertical tabs and Unicode spaces are treated
# as part of a word.
SEPARATORS = " \t\n\r\f"
WORD_PATTERN = f"[^{SEPARATORS}]+"

# Consumes one word of single-spaced text and captures the bigram it starts with a lookahead.
_BIGRAM_PATTERN = "(?<![^ ])(?=([^ ]++ [^ ]++))[^ ]++ "


def one_line(text: Column) -> Column:
    """Convert text to a single line, replacing null with "" and each CR or LF with a space."""
    space = lit(" ")
    non_null_text = coalesce(text, lit(""))
    return replace(replace(non_null_text, lit("\r"), space), lit("\n"), space)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_words(text: Column) -> Column:
    """Return whether the text contains at least one word."""
    return text.rlike(WORD_PATTERN)


def words(text: Column) -> Column:
    """Split text into words, preserving order and duplicates."""
    # Most texts use only spaces as separators, and splitting on one character needs no regex.
    needs_regex = reduce(or_, (text.contains(sep) for sep in SEPARATORS.lstrip(" ")))
    regex_tokens = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return when(needs_regex, regex_tokens).otherwise(array_remove(split(text, " "), ""))


def distinct_words(text: Column) -> Column:
    """Return the distinct words, which are the tokens counted during training."""
    return array_distinct(words(text))


def scoring_tokens(text: Column) -> Column:
    """Split text on single spaces into the tokens counted during scoring.

    Duplicates and empty tokens are kept, except for trailing empty tokens. An empty string yields
    one empty token, while a string of only spaces yields none.
    """
    trimmed = rtrim(text)
    only_spaces = (trimmed == "") & (text != "")
    return when(only_spaces, array()).otherwise(split(trimmed, " "))


def words_and_pairs(text: Column) -> Column:
    """Return unigrams followed by bigrams, which are space-joined so they cannot equal a word."""
    bigrams = regexp_extract_all(array_join(words(text), " "), lit(_BIGRAM_PATTERN), 1)
    return concat(words(text), bigrams)


def hash_buckets(tokens: Column, n_buckets: int) -> Column:
    """Hash each token to a bucket from 0 to ``n_buckets - 1``, based only on its string value."""
    return transform(tokens, lambda token: pmod(xxhash64(token), lit(n_buckets)))
