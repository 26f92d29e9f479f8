"""Vectorised tokenisation of text batches, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starloom.llm.batches import make_text_udf
from starloom.llm.segments import (
    as_lists,
    as_strings,
    sizes_to_bounds,
    expand_ranges,
    flat_bytes,
)

WHITE_SPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-gram within a text."""
        starts = self.bounds[:-1]
        return expand_ranges(starts, np.maximum(self.bounds[1:] - width + 1, starts))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. ``codes`` are indexes into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def ascii_char_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``. A null text has no words."""
    data, text_bounds = flat_bytes(texts)
    is_separator = ascii_char_mask(data, separators)
    can_start = np.append(True, is_separator)
    can_end = np.append(is_separator, True)
    can_start[text_bounds] = can_end[text_bounds] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_separator)
    ends = np.flatnonzero(can_end[1:] & ~is_separator) + 1
    values = as_strings(
        data.tobytes().translate(None, separators), sizes_to_bounds(ends - starts)
    )
    return TokenizedTexts(values, np.searchsorted(starts, text_bounds), starts)


def dictionary_encode_words(words: TokenizedTexts) -> EncodedWords:
    """Dictionary-encode words, assigning codes in order of first appearance."""
    encoded = words.values.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), words.bounds)


def lookup_vocabulary_indexes(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each value, or -1 if it is out of vocabulary."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


def split_letter_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lower-case words made of Unicode letters and combining marks."""
    # Do a cheap ASCII split first, so the Unicode rules run only once per distinct token.
    tokens = dictionary_encode_words(split_words(texts, NOT_ALPHABETIC))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", " "
    )
    subtokens = dictionary_encode_words(split_words(normalized))
    starts = subtokens.bounds[tokens.codes]
    ends = subtokens.bounds[tokens.codes + 1]
    codes = subtokens.codes[expand_ranges(starts, ends)[1]]
    return EncodedWords(
        subtokens.vocabulary, codes, sizes_to_bounds(ends - starts)[tokens.bounds]
    )


def letter_words(text: Column | str) -> Column:
    """Split a text column into an array of lower-case words made of letters and combining marks."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_letter_words(texts)
        return as_lists(words.vocabulary.take(words.codes), words.bounds)

    return make_text_udf(tokenize, "array<string>")(text)
