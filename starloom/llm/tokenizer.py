"""Pre-tokenization and byte-level BPE encoding using a tiktoken rank file."""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from starloom.llm.batches import MIB, iter_text_slices
from starloom.llm.segments import as_strings, sizes_to_bounds, flat_bytes
from starloom.llm.words import EncodedWords, TokenizedTexts, dictionary_encode_words

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, BLANK = range(4)
SURROGATES = np.arange(0xD800, 0xE000)
# Batch sizes for splitting (in bytes of text) and encoding (in pre-tokens).
SPLIT_BYTES = MIB // 2
ENCODE_WORDS = 1 << 14


class Tokenizer:
    """Splits texts according to ``SPLIT_PATTERN`` and encodes pre-tokens using BPE merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self._classes = _character_classes()
        self._merger: tiktoken.Encoding | None = None

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Tokenizer:
        """Load a rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``.

        The file is read on the driver; the ranks are serialized to executors with their tasks.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def token_bytes(self) -> pa.Array:
        """Return each token's bytes, indexed by token ID, with nulls for unused IDs."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the list of token IDs for every pre-token."""
        if self._merger is None:
            self._merger = _build_encoding("(?s).+", self.ranks)
        batches = (
            words.slice(offset, ENCODE_WORDS)
            for offset in range(0, len(words), ENCODE_WORDS)
        )
        encoded = (
            list(map(self._merger.encode_ordinary, batch.to_pylist()))
            for batch in batches
        )
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def coded_words(self, texts: pa.Array) -> EncodedWords:
        """Split texts into pre-tokens and dictionary-encode them."""
        # Encode each chunk right after splitting so only its distinct pre-tokens stay in memory.
        chunks = [
            dictionary_encode_words(self.split(texts[rows]))
            for rows in iter_text_slices(texts, SPLIT_BYTES)
        ]
        merged_vocab = pa.concat_arrays(
            [chunk.vocabulary for chunk in chunks]
        ).dictionary_encode()
        vocab_bounds = sizes_to_bounds(
            np.array([len(chunk.vocabulary) for chunk in chunks])
        )
        code_mappings = np.split(merged_vocab.indices.to_numpy(), vocab_bounds[1:-1])
        bounds = sizes_to_bounds(
            np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
        )
        chunks = [
            mapping[chunk.codes]
            for mapping, chunk in zip(code_mappings, chunks, strict=True)
        ]
        pa.default_memory_pool().release_unused()
        return EncodedWords(merged_vocab.dictionary, np.concatenate(chunks), bounds)

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Return the matches of ``SPLIT_PATTERN``, computed from adjacent character classes.

        This is many times faster than regex matching and has no limit on match length.
        """
        data, text_bounds = flat_bytes(texts)
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = _to_code_points(data.tobytes().decode())
        classes = self._classes[code_points]
        is_text_boundary = np.zeros(len(offsets), bool)
        is_text_boundary[np.searchsorted(offsets, text_bounds)] = True

        # A pre-token is a run of one character class. The last whitespace character before another
        # class is split from its run and, if it is a space, becomes part of the next pre-token.
        is_class_change = classes[1:] != classes[:-1]
        is_last_whitespace = (
            is_class_change & (classes[:-1] == BLANK) & ~is_text_boundary[1:-1]
        )
        is_token_boundary = is_text_boundary.copy()
        is_token_boundary[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
        is_token_boundary[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero(is_token_boundary[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            (
                is_token_boundary[matches + 1],
                is_token_boundary[matches + 1 + len(suffix)],
            ) = (False, True)

        bounds = offsets[is_token_boundary]
        return TokenizedTexts(
            as_strings(data, bounds), np.searchsorted(bounds, text_bounds), bounds[:-1]
        )


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "starloom", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using tiktoken's Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, label in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        matched = bytes(_build_encoding(pattern, byte_ranks).encode_ordinary(all_chars))
        classes[_to_code_points(matched.decode())] = label
    return classes
