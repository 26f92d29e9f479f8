"""Exact top-k search of one shard using Block-Max MaxScore.

The method is MaxScore (Turtle and Flood, 1995) with the block maxima of Dimopoulos, Nepomnyachiy
and Suel, "Optimizing Top-k Document Retrieval Strategies for Block-Max Indexes" (2013). Posting
lists whose upper bounds sum to less than the heap threshold are non-essential: a document that
appears only in them cannot enter the heap. Candidates come from the essential lists, and a block of
a non-essential list is decompressed only for candidates that the block maxima have not pruned.

Scoring is vectorized over the candidates in a range of documents. Between ranges, the threshold
rises and the essential and non-essential lists are recomputed.
"""

from __future__ import annotations

import heapq

import numpy as np

from starloom.llm.postings import Shard
from starloom.llm.segments import expand_ranges

FIRST_RANGE_DOCS = 256
# Range size as a multiple of the number of documents already searched.
RANGE_GROWTH = 4
# Early ranges are short to establish a threshold. A known floor counts as this many searched docs.
THRESHOLD_SEED_DOCS = 4096
# Limit on the block maxima held in memory at once (one per candidate and posting list).
MAX_BOUNDS = 1 << 21


class TopK:
    """A min-heap of the top-scoring documents for one query. Ties go to the lower document id.

    ``floor`` is an optional score that ``size`` documents elsewhere are already known to reach.
    """

    def __init__(self, size: int, floor: int | None = None):
        self.size, self.floor = size, floor or 1
        self.searched = THRESHOLD_SEED_DOCS if floor else 0
        # Ids are stored as bitwise complements so that the root of the heap is the worst entry.
        self._heap: list[tuple[int, int]] = []

    @property
    def threshold(self) -> int:
        """The minimum score a document needs to enter the heap."""
        return self._heap[0][0] if len(self._heap) == self.size else self.floor

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Update the heap with documents that already meet the threshold."""
        top_indexes = np.lexsort([doc_ids, -scores])[: self.size]
        for entry in zip(
            scores[top_indexes].tolist(), (~doc_ids[top_indexes]).tolist(), strict=True
        ):
            push = heapq.heappush if len(self._heap) < self.size else heapq.heappushpop
            push(self._heap, entry)

    def hits(self) -> list[tuple[int, int]]:
        """Return ``(doc_id, score)`` pairs in descending score order."""
        return [(~key, score) for score, key in sorted(self._heap, reverse=True)]


def search_shard(
    shard: Shard, terms: np.ndarray, weights: np.ndarray, top_k: TopK
) -> None:
    """Search a shard for a query's distinct, weighted terms, updating ``top_k`` in place."""
    upper_bounds = weights * shard.list_maxima[terms]
    order = upper_bounds.argsort()
    terms = terms[order]
    weights = weights[order]
    cumulative_bounds = upper_bounds[order].cumsum()
    start = 0
    while start < len(shard.doc_ids):
        n_nonessential = cumulative_bounds.searchsorted(top_k.threshold)
        if n_nonessential == len(terms):
            return
        range_size = min(
            max(FIRST_RANGE_DOCS, RANGE_GROWTH * top_k.searched),
            MAX_BOUNDS // len(terms) + 1,
        )
        end = min(start + range_size, len(shard.doc_ids))
        docs, scores = _score_essential_lists(
            shard, terms[n_nonessential:], weights[n_nonessential:], start, end
        )
        docs, scores = _score_nonessential_lists(
            shard,
            terms[:n_nonessential],
            weights[:n_nonessential],
            docs,
            scores,
            top_k.threshold,
        )
        top_k.offer(scores, shard.doc_ids[docs])
        top_k.searched += end - start
        start = end


def _score_essential_lists(
    shard: Shard, terms: np.ndarray, weights: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the essential lists' documents in ``[start, end)`` and their partial scores."""
    end_blocks = np.minimum(
        shard.seek(terms, end - 1) + 1, shard.list_blocks[terms + 1]
    )
    term_indexes, blocks = expand_ranges(shard.seek(terms, start), end_blocks)
    block_indexes, docs, impacts = shard.decode(blocks)
    in_range = (start <= docs) & (docs < end)
    scores = np.zeros(end - start, np.int64)
    np.add.at(
        scores,
        docs[in_range] - start,
        (weights[term_indexes][block_indexes] * impacts)[in_range],
    )
    match_offsets = np.flatnonzero(scores)
    return match_offsets + start, scores[match_offsets]


def _score_nonessential_lists(
    shard: Shard,
    terms: np.ndarray,
    weights: np.ndarray,
    docs: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add scores from the non-essential lists and return the candidates that meet the threshold.

    Each candidate starts at an upper bound: its partial score plus the maxima of the blocks that
    could contain it. Lists are processed from the highest bound down, replacing each block maximum
    with the actual contribution.
    """
    blocks = shard.seek(terms[:, None], docs)
    has_block = blocks < shard.list_blocks[terms + 1, None]
    block_maxima = (
        weights[:, None] * shard.block_maxima.take(blocks, mode="clip") * has_block
    )
    scores = scores + block_maxima.sum(axis=0)
    candidates = np.flatnonzero(scores >= threshold)
    for term_index in reversed(range(len(terms))):
        to_probe = candidates[has_block[term_index, candidates]]
        if len(to_probe):
            _, block_docs, impacts = shard.decode(
                np.unique(blocks[term_index, to_probe])
            )
            positions = block_docs.searchsorted(docs[to_probe])
            contributions = (
                weights[term_index]
                * impacts[positions]
                * (block_docs[positions] == docs[to_probe])
            )
            scores[to_probe] += contributions - block_maxima[term_index, to_probe]
            candidates = candidates[scores[candidates] >= threshold]
    return docs[candidates], scores[candidates]
