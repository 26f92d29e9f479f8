"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict rule matches are always reported. In addition, generators propose overlapping candidates,
boosted trees score each on its format and context, and the scores are calibrated on held-out
examples. Candidates that meet the threshold for their kind are selected by descending probability.

Texts are scanned without a shuffle. Only the model is shipped, and its config determines its size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import parse_arrow_struct, limit_arrow_batches, make_text_udf
from starloom.llm.boosting import (
    BoostingConfig,
    Calibration,
    TrainingData,
    Forest,
    find_best_threshold,
)
from starloom.llm.pii_candidates import (
    FEATURE_PATTERNS,
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    candidate_spans,
    rule_spans,
    extract_span_features,
)
from starloom.llm.segments import flat_bytes
from starloom.sources.store import TableStore

FINDING_FIELDS = (
    "kind: string, start: int, end: int, probability: double, by_rule: boolean"
)
# Cost of a missed span relative to an unnecessary redaction.
FALSE_NEGATIVE_COST = 2.0
MAX_TRAINING_ROWS = 200_000
# Maximum candidates per scoring batch, regardless of how many a single text has.
BATCH_CANDIDATES = 8192


class Finding(NamedTuple):
    """A detected PII span. Rule matches have probability 1."""

    span: Span
    probability: float
    by_rule: bool


@dataclass(frozen=True)
class SpanModel:
    """A candidate classifier: boosted trees, calibration and a threshold per ``PII_KINDS`` entry."""

    forest: Forest
    calibration: Calibration
    thresholds: np.ndarray

    def save(self, store: TableStore, name: str) -> None:
        """Save the model as a JSON document so that redaction is reproducible across runs."""
        components = {
            "forest": asdict(self.forest),
            "calibration": asdict(self.calibration),
        }
        document = {
            key: {k: v.tolist() for k, v in fields.items()}
            for key, fields in components.items()
        }
        thresholds = dict(zip(PII_KINDS, self.thresholds.tolist(), strict=True))
        document |= {"thresholds": thresholds, "features": FEATURE_PATTERNS}
        store.write_document(name, document)

    @classmethod
    def load(cls, store: TableStore, name: str) -> SpanModel:
        """Open a model that ``save`` wrote. Raises ``ValueError`` if it learned other features."""
        document = store.read_document(name)
        if document is None:
            raise FileNotFoundError(f"There is no model {name} in {store.root}.")
        if document["features"] != FEATURE_PATTERNS:
            raise ValueError(
                f"The model {name} was trained on other features. Train it again."
            )

        def load_arrays(component: str) -> dict[str, np.ndarray]:
            return {
                key: np.array(values) for key, values in document[component].items()
            }

        thresholds = np.array([document["thresholds"][kind] for kind in PII_KINDS])
        return cls(
            Forest(**load_arrays("forest")),
            Calibration(**load_arrays("calibration")),
            thresholds,
        )

    def find(self, texts: Mapping[int, str]) -> dict[int, list[Finding]]:
        """Return each text's findings, keyed by row index and sorted by kind and position."""
        accepted = defaultdict(list)
        for batch, features in _iter_candidate_batches(texts):
            probabilities = self.calibration(self.forest.scores(features))
            for index in np.flatnonzero(
                probabilities >= self.thresholds[features[:, 0]]
            ):
                row, span = batch[index]
                accepted[row].append(Finding(span, float(probabilities[index]), False))
        return {
            row: _select_findings(text, accepted[row]) for row, text in texts.items()
        }


def train_span_model(
    labelled_df: DataFrame,
    boosting_config: BoostingConfig = BoostingConfig(),
    false_negative_cost: float = FALSE_NEGATIVE_COST,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SpanModel:
    """Train a model on rows of ``text`` and ``spans``, where a span is ``(kind, start, end)``.

    A candidate is positive if it exactly matches a labelled span. Spark aggregates candidates by
    feature vector, and at most ``max_rows`` aggregated rows are sampled by hash for fitting. A
    quarter of the texts is held out for calibration and threshold tuning. Null ``spans`` are
    treated as empty. Raises ``ValueError`` if either split has no candidates.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_spans = enumerate(batch["spans"].to_pylist())
            labels = {
                (row, *span.values()) for row, spans in row_spans for span in spans
            }
            for candidates, features in _iter_candidate_batches(
                _prefilter_texts(batch["text"])
            ):
                is_positive = [
                    (row, PII_KINDS[span.kind], *span[1:]) in labels
                    for row, span in candidates
                ]
                held_out = batch["held_out"].take([row for row, _ in candidates])
                columns = [list(map(bytes, features)), held_out, is_positive]
                yield pa.record_batch(columns, ["features", "held_out", "is_positive"])

    limit_arrow_batches(labelled_df.sparkSession)
    spans_sql = "transform(ifnull(spans, array()), span -> struct(span.kind, span.start, span.end))"
    texts_df = labelled_df.select(
        "text", *alias_columns(spans=spans_sql, held_out="pmod(xxhash64(text), 4) = 0")
    )
    counts = (
        texts_df.mapInArrow(
            featurize, "features binary, held_out boolean, is_positive boolean"
        )
        .groupBy("features", "held_out")
        .agg(*alias_columns(positives="count_if(is_positive)", total="count(*)"))
        .orderBy(F.xxhash64("features", "held_out"))
        .limit(max_rows)
        .toArrow()
    )
    held_out = counts["held_out"].to_numpy()
    if held_out.all() or not held_out.any():
        raise ValueError("The labelled texts have too few candidates to learn from.")
    features = flat_bytes(counts["features"].combine_chunks())[0].reshape(
        len(counts), -1
    )
    examples = TrainingData(
        features, counts["positives"].to_numpy(), counts["total"].to_numpy()
    )

    forest = boosting_config.fit(examples.where(~held_out))
    validation = examples.where(held_out)
    scores = forest.scores(validation.features)
    calibration = Calibration.fit(scores, validation)
    kind_masks = (validation.features[:, 0] == kind for kind in range(len(PII_KINDS)))
    thresholds = [
        find_best_threshold(
            calibration(scores[mask]), validation.where(mask), false_negative_cost
        )
        for mask in kind_masks
    ]
    return SpanModel(forest, calibration, np.array(thresholds))


def detect_pii(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``(doc_id, findings)`` for every row, with findings sorted by kind and position.

    Findings have the fields in ``FINDING_FIELDS``, with offsets in code points. Model findings do
    not overlap each other, and each covers some text that no rule match does. Ties in probability
    go to the longer candidate, then the earlier one. Thresholds are inclusive.

    Null and empty texts have no findings. Duplicate rows and rows with a null id are preserved.
    Texts are scanned in full, other columns are ignored, and empty input gives empty output.
    """
    return docs_df.select("doc_id", *alias_columns(findings=_findings_column(model)))


def evaluate_redaction(labelled_df: DataFrame, model: SpanModel) -> DataFrame:
    """Evaluate a model on all rows of ``text`` and ``spans``, returning metrics per PII kind.

    ``recall`` is the fraction of ``labelled`` spans fully contained in a finding of any kind, and
    ``rule_recall`` is the recall of the rules alone. ``precision`` is the fraction of ``found``
    spans that overlap a labelled span. A ratio is null if its denominator is zero. Null ``spans``
    are treated as empty, duplicate rows are each counted, other columns are ignored, and empty
    input gives empty output.
    """
    contains_sql = "f.start <= s.start AND s.end <= f.end"
    recall_sql = f"""transform(spans, s -> struct(s.kind AS kind,
        exists(findings, f -> {contains_sql}) AS caught,
        exists(findings, f -> f.by_rule AND {contains_sql}) AS by_rule, boolean(NULL) AS deserved))"""
    precision_sql = """transform(findings, f -> struct(f.kind AS kind,
        boolean(NULL) AS caught, boolean(NULL) AS by_rule,
        exists(spans, s -> f.start < s.end AND s.start < f.end) AS deserved))"""
    findings_df = labelled_df.select(
        *alias_columns(spans="ifnull(spans, array())", findings=_findings_column(model))
    )
    metrics = alias_columns(
        labelled="count(caught)",
        found="count(deserved)",
        recall="avg(int(caught))",
        rule_recall="avg(int(by_rule))",
        precision="avg(int(deserved))",
    )
    return (
        findings_df.selectExpr(f"inline(concat({recall_sql}, {precision_sql}))")
        .groupBy("kind")
        .agg(*metrics)
    )


def redact(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace every finding in ``docs_df`` with a placeholder such as ``[EMAIL]``.

    Overlapping findings are merged and use the first one's placeholder. Null texts stay null,
    ``n_chars`` is recomputed if present, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        prefiltered = _prefilter_texts(texts)
        redacted = [
            _mask_findings(prefiltered[row], findings)
            for row, findings in model.find(prefiltered).items()
        ]
        replace_mask = np.zeros(len(texts), bool)
        replace_mask[list(prefiltered)] = True
        return pc.replace_with_mask(texts, replace_mask, pa.array(redacted, texts.type))

    redacted_df = docs_df.withColumn(
        "text", make_text_udf(redact_batch, "string")("text")
    )
    if "n_chars" not in docs_df.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def _findings_column(model: SpanModel) -> Column:
    """Build a column expression that detects PII in the ``text`` column."""
    list_type = pa.list_(parse_arrow_struct(f"struct<{FINDING_FIELDS}>"))

    def detect_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = [[] for _ in range(len(texts))]
        for row, findings in model.find(_prefilter_texts(texts)).items():
            findings_by_row[row] = [
                (PII_KINDS[span.kind], *span[1:], *rest) for span, *rest in findings
            ]
        return pa.array(findings_by_row, list_type)

    return make_text_udf(detect_batch, f"array<struct<{FINDING_FIELDS}>>")("text")


def _prefilter_texts(texts: pa.Array) -> dict[int, str]:
    """Return the texts that may contain PII, keyed by row index."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return dict(zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True))


def _iter_candidate_batches(
    texts: Mapping[int, str],
) -> Iterator[tuple[list[tuple[int, Span]], np.ndarray]]:
    """Yield batches of ``(row, candidate)`` pairs with their feature matrices."""
    candidates = (
        (row, span) for row, text in texts.items() for span in candidate_spans(text)
    )
    while batch := list(islice(candidates, BATCH_CANDIDATES)):
        yield batch, extract_span_features([(texts[row], span) for row, span in batch])


def _select_findings(text: str, accepted: list[Finding]) -> list[Finding]:
    """Return rule matches plus the most probable non-overlapping candidates that add coverage."""
    selected = [Finding(span, 1.0, True) for span in rule_spans(text)]
    rule_coverage, model_coverage = np.zeros((2, len(text)), bool)
    for (_, start, end), *_ in selected:
        rule_coverage[start:end] = True

    def priority_key(finding: Finding) -> tuple:
        return (
            -finding.probability,
            finding.span.start - finding.span.end,
            finding.span.start,
            finding.span,
        )

    for finding in sorted(accepted, key=priority_key):
        span_slice = slice(finding.span.start, finding.span.end)
        if not model_coverage[span_slice].any():
            model_coverage[span_slice] = True
            if not rule_coverage[span_slice].all():
                selected.append(finding)
    return sorted(selected)


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(
        (finding.span for finding in findings), key=lambda span: span.start
    ):
        if start >= position:
            parts += [text[position:start], f"[{PII_KINDS[kind].upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
