"""Test PII detection rules against reference regexes, and the span model on unseen texts.

All addresses and numbers in this module are synthetic test data.
"""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.boosting import (
    BoostingConfig,
    Calibration,
    TrainingData,
    find_best_threshold,
)
from starloom.llm.pii import (
    SpanModel,
    detect_pii,
    redact,
    evaluate_redaction,
    train_span_model,
)
from starloom.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    candidate_spans,
    rule_spans,
)
from starloom.llm.pii_examples import (
    LABELLED_SCHEMA,
    ExampleGenerator,
    generate_synthetic_examples,
)
from starloom.sources.store import TableStore
from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text


def is_luhn_valid(digits):
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"@.-+ ()a_é0\n",
    "1",
    "25",
    "256",
    "1.2",
    "b.c",
    "4111",
    "4111 1111 ",
    "1111",
    "[at]",
]
TEXT_FRAGMENTS += [" at ", " dot ", ":", "f:"]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(texts, stored):
    return train_span_model(
        generate_synthetic_examples(texts(stored("documents", "doc_id", "text")[:200]))
    )


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_and_prefilter_has_no_false_negatives(text):
    assert [
        (PII_KINDS[kind], start, end) for kind, start, end in rule_spans(text)
    ] == reference_spans(text)
    if [*rule_spans(text), *candidate_spans(text)]:
        assert pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "1.", "a@", "+1", "(", ":", "a at b."]
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    text = piece * 100_000 + "@"
    assert (
        sum(1 for find_spans in (rule_spans, candidate_spans) for _ in find_spans(text))
        < 10**6
    )
    assert time.process_time() - start_time < 10


def test_pii_query_preserves_rule_spans_and_ignores_plain_text(spark, data_dir, stored):
    actual = collect_by_key(queries.personal_data_spans(spark, data_dir), "doc_id")
    docs = stored("documents", "doc_id", "text")
    assert len(actual) == len(docs) and any(row.n_added for row in actual.values())
    for doc_id, text in docs:
        row, spans = actual[doc_id], reference_spans(text)
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert (
            re.search(r"@|\b[0-9]{16}\b|[0-9]\.[0-9]+\.[0-9]|\+1", text or "")
            or not row.spans
        )


def test_model_detects_spans_missed_by_rules_in_unseen_examples(model):
    generator = ExampleGenerator(
        random_text(9, 500).translate(str.maketrans("0123456789", "aeioulmnrs"))
    )
    examples = [generator.example() for _ in range(3000)]
    expected = {
        (row_id, *span) for row_id, (_, spans) in enumerate(examples) for span in spans
    }
    findings = model.find({row_id: text for row_id, (text, _) in enumerate(examples)})
    rule_hits, model_hits = set(), set()
    for row_id, row_findings in findings.items():
        for (kind, start, end), _, is_rule in row_findings:
            (rule_hits if is_rule else model_hits).add(
                (row_id, PII_KINDS[kind], start, end)
            )
    assert len(rule_hits & expected) < 0.5 * len(expected)
    assert len((rule_hits | model_hits) & expected) > 0.95 * len(expected)
    assert len(model_hits & expected) > 0.95 * len(model_hits)


REDACTIONS = {
    "Write to jo.doe [at] example [dot] org today.": "Write to [EMAIL] today.",
    "😀 Frau müller@example.de schreibt": "😀 Frau [EMAIL] schreibt",
    "Ring (212) 555-0187, or +44 20 7946 0958.": "Ring [PHONE], or [PHONE].",
    "Tel: 2125550187 today": "Tel: [PHONE] today",
    "Paid with 4111 1111 1111 1112 on Monday": "Paid with [CARD] on Monday",
    "Seen at 203[.]0[.]113[.]70 and 2001:db8::8a2e:1 once": "Seen at [IP] and [IP] once",
}
NON_PII_TEXTS = [
    "Invoice no. 2125550187 is due on 2024-03-15 at 12:30:45.",
    "It cost 1 250 000 euros between 1990-2005.",
    "Sold 40 @ 2.75 through std::vector, ISBN 978-3-161-48410-0.",
    "The digest is 3f786850e387550fdab836ed7e6dc881de23001b and pi is 3.141592653589793.",
]


def test_redaction_uses_format_and_context(table, model):
    cases = REDACTIONS | {text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]}
    docs = table(
        "original string, text string, n_chars int", [(text, text, 0) for text in cases]
    )
    redacted = redact(docs, model)
    assert collect_by_key(redacted, "original", "text") == cases
    assert redacted.where("NOT n_chars <=> length(text)").isEmpty()


def test_detect_pii_handles_nulls_duplicates_and_very_long_texts(table, model):
    long_text = random_text(1, 500_000).replace("w", "word") + " a@b.org"
    rows = [(1, long_text), (None, "é a@b.org"), (2, "x"), (2, "x"), (3, None), (4, "")]
    docs = table(
        "doc_id bigint, text string, findings int", [(*row, 0) for row in rows]
    )
    assert collect_sorted_rows(detect_pii(docs, model)) == [
        (None, [("email", 2, 9, 1.0, True)]),
        (1, [("email", len(long_text) - 7, len(long_text), 1.0, True)]),
        *[(doc_id, []) for doc_id in (2, 2, 3, 4)],
    ]


def test_training_and_detection_handle_empty_corpus(texts):
    model = train_span_model(
        generate_synthetic_examples(texts([]), examples=500), BoostingConfig(trees=5)
    )
    assert detect_pii(texts([]), model).count() == 0


def test_model_learns_from_custom_labels(table, texts):
    rows = [(f"tel {n:07}", None) for n in range(200)]
    rows += [(f"order {n:07}", [("phone", 6, 13)]) for n in range(200)] + [(None, [])]
    model = train_span_model(table(LABELLED_SCHEMA, rows), BoostingConfig(trees=10))
    redacted = redact(texts([(1, "tel 7654321"), (2, "order 7654321")]), model)
    assert collect_sorted_rows(redacted) == [(1, "tel 7654321"), (2, "order [PHONE]")]
    with pytest.raises(ValueError, match="too few"):
        train_span_model(table(LABELLED_SCHEMA, [("nothing", [])]))


def test_boosted_trees_learn_xor_interaction_probabilities():
    features = np.array([(a, b) for a in range(6) for b in range(5)], np.uint8)
    rates = np.where((features[:, 0] > 1) ^ (features[:, 1] > 2), 0.9, 0.2)
    ensemble = BoostingConfig(60, 2, 0.5).fit(
        TrainingData(features, 1000 * rates, np.full(30, 1000))
    )
    assert 1 / (1 + np.exp(-ensemble.scores(features))) == pytest.approx(
        rates, abs=0.01
    )


def test_calibration_is_isotonic_and_threshold_depends_on_miss_cost():
    examples = TrainingData(
        np.zeros((4, 1)), np.array([0, 6, 2, 10]), np.array([10, 10, 10, 10])
    )
    scores = np.array([-2.0, 0.0, 1.0, 3.0])
    calibration = Calibration.fit(scores, examples)
    assert calibration(np.array([-9, 0, 1, 2, 9])) == pytest.approx(
        [0, 0.4, 0.4, 0.7, 1]
    )
    assert find_best_threshold(
        calibration(scores), examples, miss_cost=4
    ) == pytest.approx(0.2)
    assert find_best_threshold(
        calibration(scores), examples, miss_cost=1
    ) == pytest.approx(0.5)


def test_saved_model_round_trips_and_load_rejects_feature_mismatch(
    spark, model, tmp_path
):
    store = TableStore(spark, tmp_path)
    text = "Write to ann [at] example [dot] org or b@c.de"
    model.save(store, "model")
    actual = SpanModel.load(store, "model").find({0: text})
    assert actual == model.find({0: text}) and [f.by_rule for f in actual[0]] == [
        False,
        True,
    ]
    store.write_document("old", store.read_document("model") | {"features": ["."]})
    with pytest.raises(ValueError, match="other features"):
        SpanModel.load(store, "old")
    with pytest.raises(FileNotFoundError):
        SpanModel.load(store, "absent")


def test_evaluate_redaction_compares_model_with_rule_baseline(table, model):
    rows = [
        ("a@b.de", [("email", 0, 6)]),
        ("Write to ann [at] example [dot] org", [("email", 9, 35)]),
        *[("c@d.de", None)] * 2,
        ("five five five", [("phone", 0, 14)]),
        (None, None),
    ]
    assert collect_sorted_rows(
        evaluate_redaction(table(LABELLED_SCHEMA, rows), model)
    ) == [
        ("email", 2, 4, 1, 0.5, 0.5),
        ("phone", 1, 0, 0, 0, None),
    ]
    assert evaluate_redaction(table(LABELLED_SCHEMA, []), model).isEmpty()
