"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal
from starloom.llm.batches import MIB
from starloom.session import stage


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and text bytes in a training sample.

    Exceeding ``labels`` distinct labels raises ``ValueError``, since it suggests the wrong column.
    """

    docs: int = 100_000
    text_bytes: int = 32 * MIB
    labels: int = 1000


class Sample(NamedTuple):
    """Staged ``(label, text)`` rows and the row count per label in the full input."""

    rows: DataFrame
    label_counts: dict[Any, int]


def draw_training_sample(labelled_docs: DataFrame, limit: SampleLimit) -> Sample:
    """Sample distinct, untruncated ``(label, text)`` rows within the limit, roughly class-balanced.

    Sampling is based on a text hash, so it is independent of ids, row order and partitioning. Rows
    with a null label or text are excluded, as are texts larger than a quarter of the byte limit.
    """
    text_bytes = F.octet_length("text")
    label_counts = _count_labels(labelled_docs, limit.labels)
    sampling_key = _sampling_key(label_counts, "text")
    sampled = labelled_docs.select("label", "text").where(
        (sampling_key < limit.docs) & (text_bytes <= limit.text_bytes // 4)
    )
    candidates = (
        sampled.select(sampling_key.alias("ticket"), text_bytes.alias("size"))
        .distinct()
        .orderBy("ticket")
    )
    candidates = candidates.limit(limit.docs + 1).toArrow()
    cutoff = np.searchsorted(
        np.cumsum(candidates["size"])[: limit.docs], limit.text_bytes, "right"
    )
    if cutoff < len(candidates):
        sampled = sampled.where(
            sampling_key < candidates["ticket"][int(cutoff)].as_py()
        )
    return Sample(stage(sampled.distinct()), label_counts)


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> Sample:
    """Join documents to a separate ``(doc_id, label)`` table and apply ``draw_training_sample``.

    At most ``limit.docs`` labels are broadcast, so the corpus is not shuffled.
    """
    label_counts = _count_labels(labels, limit.labels)
    sampling_key = _sampling_key(label_counts, "doc_id")
    sampled_labels = (
        labels.where(sampling_key < limit.docs)
        .distinct()
        .orderBy(sampling_key)
        .limit(limit.docs)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(stage(sampled_labels)), "doc_id"
    )
    return draw_training_sample(labelled_docs, limit)._replace(
        label_counts=label_counts
    )


def _count_labels(df: DataFrame, max_labels: int) -> dict[Any, int]:
    counts = df.where("label IS NOT NULL").groupBy("label").count().take(max_labels + 1)
    if len(counts) > max_labels:
        raise ValueError(
            f"There are more than the {max_labels} labels that the SampleLimit allows."
        )
    return dict(counts)


def _sampling_key(label_counts: dict[Any, int], column: str) -> Column:
    """Return a hash-based key where ``key < n`` selects about n rows per label, or all if fewer."""
    uniform = F.shiftrightunsigned(F.xxhash64("label", column), 11) / float(1 << 53)
    return uniform * F.expr(
        f"try_element_at({literal(label_counts)}, label)" if label_counts else "NULL"
    )
