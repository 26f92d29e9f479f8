"""Inverted index shards: compressed posting lists with a score upper bound for each block.

A shard indexes all terms in a subset of the documents, which get local indices starting at 0. Each
posting list is split into blocks of varint-encoded document gaps and term frequencies. A block's
last document and maximum impact are stored separately, so they can be read without decoding it.

Shards are independent. Impacts are computed from the shard's own mean document length and rescaled
to corpus-wide upper bounds on load. A corpus can therefore be indexed in a single pass and extended
just by appending shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.segments import (
    as_binaries,
    as_lists,
    sizes_to_bounds,
    expand_ranges,
    bounds_to_segment_ids,
    run_bounds,
)
from starloom.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    dictionary_encode_words,
    split_words,
)

BLOCK_POSTINGS = 64
SHARD_SCHEMA = """terms array<string>, list_sizes array<int>, doc_ids array<bigint>, lengths array<int>,
    block_ends array<int>, block_maxima array<int>, block_sizes array<int>, data binary"""
IMPACT_SCALE = 1_000_000


class CorpusSize(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    docs: int
    terms: int

    @classmethod
    def of(cls, doc_lengths: np.ndarray) -> CorpusSize:
        """Compute the corpus size from per-document term counts."""
        return cls(int(np.count_nonzero(doc_lengths)), int(doc_lengths.sum()))


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    ``saturation_tenths`` is k1 in tenths, and ``length_pct`` is b in percent.
    """

    saturation_tenths: int = 12
    length_pct: int = 25

    def norms(self, doc_lengths: np.ndarray, corpus: CorpusSize) -> np.ndarray:
        """Return each document's length normalization factor, which is 100 at the mean length."""
        scaled_lengths = (
            doc_lengths.astype(object)
            * (self.length_pct * corpus.docs)
            // max(corpus.terms, 1)
        )
        return 100 - self.length_pct + scaled_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight."""
        scaled_freqs = 1000 * term_freqs
        return (
            IMPACT_SCALE
            * scaled_freqs
            // (scaled_freqs + self.saturation_tenths * norms)
        )


def rescale_upper_bounds(
    max_impacts: np.ndarray, shard_norms: np.ndarray, corpus_norms: np.ndarray
) -> np.ndarray:
    """Convert maximum impacts under ``shard_norms`` to upper bounds under ``corpus_norms``.

    An impact is ``IMPACT_SCALE / (1 + x)``, rounded down, where x is proportional to the norm. The
    smallest ratio of corpus norm to shard norm therefore limits how far any x can decrease.
    """
    norm_decreased = corpus_norms < shard_norms
    if not norm_decreased.any():
        return max_impacts
    min_ratio = (corpus_norms[norm_decreased] / shard_norms[norm_decreased]).min()
    min_x = np.maximum(IMPACT_SCALE / (max_impacts + 1) - 1, 0)
    return np.ceil(IMPACT_SCALE / (1 + min_ratio * min_x)).astype(np.int64)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def build_shard(docs: pa.RecordBatch, scoring: Bm25) -> pa.RecordBatch:
    """Index a batch of ``(doc_id, text)`` as a single row of ``SHARD_SCHEMA``."""
    vocabulary, token_ids, doc_bounds = dictionary_encode_words(
        split_terms(docs["text"])
    )
    term_ids, doc_indices, term_freqs = _build_postings(token_ids, doc_bounds)
    doc_lengths = np.diff(doc_bounds)
    norms = scoring.norms(doc_lengths, CorpusSize.of(doc_lengths))
    lists = run_bounds(term_ids)
    block_starts = np.flatnonzero(
        (np.arange(len(term_ids)) - lists[term_ids]) % BLOCK_POSTINGS == 0
    )
    block_bounds = np.append(block_starts, len(term_ids))
    max_impacts = np.maximum.reduceat(
        scoring.impacts(term_freqs, norms[doc_indices]), block_starts
    )
    values = np.empty((len(term_ids), 2), np.int32)
    values[:, 0], values[:, 1] = np.diff(doc_indices, prepend=0), term_freqs
    values[block_starts, 0] = doc_indices[block_starts]
    data, value_bounds = encode_varints(values.ravel())
    lists = {
        "terms": vocabulary,
        "list_sizes": np.diff(lists).astype(np.int32),
        "doc_ids": docs["doc_id"],
        "lengths": doc_lengths.astype(np.int32),
        "block_ends": doc_indices[block_bounds[1:] - 1],
        "block_maxima": max_impacts.astype(np.int32),
        "block_sizes": np.diff(value_bounds[2 * block_bounds]).astype(np.int32),
    }
    row = {name: as_lists(items, [0, len(items)]) for name, items in lists.items()}
    return pa.record_batch(row | {"data": as_binaries(data, [0, len(data)])})


def _build_postings(
    token_ids: np.ndarray, doc_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's term id, document index and frequency, sorted by term and document."""
    packed_keys = token_ids.astype(np.int64) << 32
    packed_keys |= bounds_to_segment_ids(doc_bounds)
    packed_keys.sort()
    key_bounds = run_bounds(packed_keys)
    packed_keys = packed_keys[key_bounds[:-1]]
    return (
        (packed_keys >> 32).astype(np.int32),
        packed_keys.astype(np.int32),
        np.diff(key_bounds),
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as varints, returning the bytes and their boundary offsets.

    Each byte holds seven bits, least significant group first. The high bit is the continuation bit.
    """
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    bounds = sizes_to_bounds(sizes)
    data = np.empty(bounds[-1], np.uint8)
    offsets = bounds[:-1]
    while len(values):
        has_more = values > 127
        data[offsets] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return data, bounds


def decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``encode_varints`` bytes, returning the values and each one's last byte offset."""
    last_offsets = offsets = np.flatnonzero(data < 128)
    values = data[last_offsets].astype(np.int64)
    pending = np.arange(len(last_offsets))
    while (has_more := data[offsets - 1] > 127).any():
        offsets = offsets[has_more] - 1
        pending = pending[has_more]
        values[pending] = values[pending] << 7 | data[offsets] & 127
    return values, last_offsets


class Shard:
    """A ``SHARD_SCHEMA`` row scored against a corpus. Terms and blocks are addressed by index."""

    def __init__(self, row: pa.RecordBatch, corpus: CorpusSize, scoring: Bm25):
        def read_ints(column: str) -> np.ndarray:
            return row[column].flatten().to_numpy().astype(np.int64)

        self.terms = row["terms"].flatten()
        self.doc_ids = read_ints("doc_ids")
        doc_lengths = read_ints("lengths")
        self._norms = scoring.norms(doc_lengths, corpus)
        self._scoring = scoring
        shard_norms = scoring.norms(doc_lengths, CorpusSize.of(doc_lengths))
        self.block_maxima = rescale_upper_bounds(
            read_ints("block_maxima"), shard_norms, self._norms
        )
        self.list_blocks = sizes_to_bounds(
            -(-read_ints("list_sizes") // BLOCK_POSTINGS)
        )
        self.list_maxima = np.maximum.reduceat(self.block_maxima, self.list_blocks[:-1])
        self._skips = bounds_to_segment_ids(self.list_blocks) << 32 | read_ints(
            "block_ends"
        )
        self._block_bounds = sizes_to_bounds(read_ints("block_sizes"))
        self._data = np.frombuffer(row["data"][0].as_buffer(), np.uint8)

    def seek(self, term_ids: np.ndarray, doc_indices: np.ndarray | int) -> np.ndarray:
        """Return each term's block that could contain the document, or one past its last block."""
        return self._skips.searchsorted(term_ids << 32 | doc_indices)

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode blocks, returning each posting's index in ``blocks``, document and impact."""
        block_indices, offsets = expand_ranges(
            self._block_bounds[blocks], self._block_bounds[blocks + 1]
        )
        values, last_offsets = decode_varints(self._data[offsets])
        block_indices = block_indices[last_offsets[::2]]
        gaps = values[::2]
        prefix_sums = gaps.cumsum()
        doc_indices = (
            prefix_sums
            - (prefix_sums - gaps)[block_indices.searchsorted(np.arange(len(blocks)))][
                block_indices
            ]
        )
        return (
            block_indices,
            doc_indices,
            self._scoring.impacts(values[1::2], self._norms[doc_indices]),
        )
