"""Test language and toxicity classifiers using hand-computed scores and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex

from starloom.llm import language, queries, toxicity
from starloom.llm.sampling import SampleLimit, draw_training_sample
from starloom.llm.tables import read_table
from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import random_text


def test_training_sample_respects_limits_and_includes_rare_label(table):
    rows = [("common", random_text(n, 20)) for n in range(2000)] + [
        ("rare", "x"),
        ("rare", "x"),
    ]
    labelled = table("label string, text string", [*rows, (None, "y"), ("rare", None)])
    by_docs = draw_training_sample(labelled, SampleLimit(docs=50)).rows.collect()
    by_bytes = draw_training_sample(
        labelled.repartition(5), SampleLimit(text_bytes=1000)
    ).rows.collect()
    assert 25 < len(by_docs) <= 50 and by_docs.count(("rare", "x")) == 1
    assert 800 < sum(len(row.text) for row in by_bytes) <= 1000
    assert set(by_bytes) < set(by_docs)


@pytest.fixture(scope="module")
def two_languages(table):
    rows = [
        ("aa", "Abab abab, shared."),
        ("zz", "xÿxÿ shared"),
        (None, "abab"),
        ("zz", None),
    ]
    return language.train_language_model(table("lang string, text string", rows))


def test_word_scores_prefer_known_words_and_back_off_to_ngrams(two_languages):
    words = ["shared", "abab", "ababab", "qÿq", "qqq"]
    shared, known, ngram_backoff, char_backoff, unknown = two_languages.word_scores(
        pa.array(words)
    )
    assert shared[0] - shared[1] == pytest.approx(
        math.log10((1 / 3) / (1 / 2)), abs=1e-6
    )
    assert known.tolist() == pytest.approx([math.log10(2 / 3 * 50), 0])
    assert ngram_backoff.tolist() == pytest.approx([math.log10(2 / 11 * 190), 0])
    assert char_backoff.tolist() == pytest.approx([0, math.log10(2 / 10 * 240)])
    assert unknown.tolist() == [0, 0]


def test_identify_languages_handles_edge_cases(table, two_languages):
    cases = [
        None,
        "",
        "12 ?! \u0301",
        "漢字",
        "XŸXŸ",
        "ab" * 1_000_000 + " abab" * 500_000,
    ]
    rows = [*enumerate(cases), (None, "abab"), (None, "abab")]
    docs = table(
        "doc_id long, text string, found int, score int", [(*r, 0, 0) for r in rows]
    )
    actual = collect_sorted_rows(language.identify_languages(docs, two_languages))
    assert [row[1] for row in actual] == [
        "aa",
        "aa",
        "und",
        "und",
        "und",
        "aa",
        "zz",
        "aa",
    ]
    assert [row[2] for row in actual[2:6]] == [0, 0, 0, 0.5]
    assert language.identify_languages(docs.limit(0), two_languages).count() == 0


def test_language_is_undetermined_without_training_data(table, texts):
    model = language.train_language_model(table("lang string, text string", []))
    assert collect_sorted_rows(
        language.identify_languages(texts([(1, "word")]), model)
    ) == [(1, "und", 0)]


def test_language_accuracy_on_held_out_documents(spark, data_dir, stored):
    labels = dict(stored("documents", "doc_id", "lang"))
    predicted = collect_by_key(queries.document_languages(spark, data_dir), "doc_id")
    assert predicted.keys() == labels.keys()
    assert all(0 <= row.score <= 1 for row in predicted.values())
    held_out = [
        row
        for key, row in predicted.items()
        if row.held_out and labels[key] and row.score
    ]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    matrix = rng.random((40, 5)) < 0.4
    examples = toxicity.SparseTrainingData(
        *np.nonzero(matrix), rng.integers(4, size=40), rng.random(40)
    )

    def log_likelihood(params):
        thresholds = np.array([-np.inf, *params[5:], np.inf])
        cdf = 1 / (1 + np.exp((matrix @ params[:5])[:, None] - thresholds))
        return examples.weights @ np.log(np.diff(cdf)[np.arange(40), examples.levels])

    params = np.array([*rng.normal(size=5), -1, 0.2, 1.5])
    expected = [
        (log_likelihood(params + h) - log_likelihood(params - h)) / 2e-6
        for h in np.eye(8) * 1e-6
    ]
    gradient = np.concatenate(
        toxicity.likelihood_gradient(examples, params[:5], params[5:])
    )
    assert gradient == pytest.approx(expected, abs=1e-5)


# Placeholder insults, indexed by severity grade.
INSULTS = ["", "grump", "snarl", "fester"]


@pytest.fixture(scope="module")
def four_grades(table, texts):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(900)]
    fillers = [a + b for a in "bcdfg" for b in "aeiou"]
    rows = [
        (n, " ".join([*rng.sample(fillers, 6), INSULTS[g]]))
        for n, g in enumerate(grades)
    ]
    labels = table(
        "doc_id long, grade int", [*enumerate(grades), (None, 3), (1, None), (900, 3)]
    )
    return toxicity.train_severity_model(texts([*rows, rows[0], (900, None)]), labels)


def test_ordinal_model_predicts_all_severity_grades(texts, four_grades):
    assert len(four_grades.thresholds) == 3 and all(np.diff(four_grades.thresholds) > 0)
    docs = texts(
        (grade, f"ba ce {word.upper()}!") for grade, word in enumerate(INSULTS)
    )
    for row in toxicity.score_severity(docs, four_grades).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, range(4))
        )
        assert row.expected_severity == pytest.approx(row.doc_id, abs=0.25)


def test_severity_score_caps_term_counts_at_three_and_log_scales_length():
    features = pa.array(["snarl", "snar-", "kind", toxicity.LENGTH_FEATURE])
    weights = np.array([2, 1, -0.25, -0.5])
    model = toxicity.SeverityModel(np.arange(2), np.array([4.0]), features, weights)
    scores = {
        "snarl": 3,
        "snarl snarled": 4,
        "snarl " * 9: 9,
        "ba " * 63: 0,
        "ba " * 128: -1,
        "snarl " * 3 + "kind " * 100_000: 9 - 0.75 - 3,
    }
    expected = [1 / (1 + math.exp(4 - score)) for score in scores.values()]
    predicted = model.predict(pa.array(list(scores))).field("expected_severity")
    assert predicted.to_pylist() == pytest.approx(expected)


def test_score_severity_handles_edge_cases(table, four_grades):
    rows = [
        (None, "grump"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "ba " * 1_000_000 + "fester"),
    ]
    docs = table(
        "doc_id long, text string, toxic int, it int", [(*r, 0, 0) for r in rows]
    )
    grades = collect_sorted_rows(
        toxicity.score_severity(docs, four_grades), "doc_id", "grade"
    )
    assert grades == [(None, 1), (1, 0), (2, 0), (2, 0), (3, 3)]
    assert toxicity.score_severity(docs.limit(0), four_grades).count() == 0


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([(1, 2)], 2)])
def test_model_trained_on_at_most_one_grade_predicts_constant(
    table, texts, labels, expected
):
    docs = texts([(1, "snarl")])
    model = toxicity.train_severity_model(docs, table("doc_id long, grade int", labels))
    assert collect_sorted_rows(
        toxicity.score_severity(docs, model), "expected_severity"
    ) == [(expected,)]


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    held_out = (
        queries.toxicity_severity(spark, sf_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    outcomes = collect_sorted_rows(held_out, "truth", "toxic")
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, True)))


def letter_runs(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_language_query_matches_reference(spark, data_root, stored):
    def extract_features(word, level):
        padded = f" {word} "
        ngrams = [padded[i : i + level] for i in range(len(padded) - level + 1)]
        return [ngram for ngram in ngrams if ngram != " "] if level else [word]

    docs = stored("documents", "doc_id", "lang", "text", size="sf0.001")
    train_set = {
        (lang, text) for doc_id, lang, text in docs if lang and not is_held_out(doc_id)
    }
    languages = sorted({lang for lang, _ in train_set})
    levels = (0, 4, 3, 2, 1)
    counts = {level: defaultdict(lambda: np.zeros(len(languages))) for level in levels}
    occurrences = Counter(
        (lang, word) for lang, text in train_set for word in letter_runs(text)
    )
    for (lang, word), n in occurrences.items():
        for level in levels:
            for feature in extract_features(word, level):
                counts[level][feature][languages.index(lang)] += n
    totals = {level: sum(counts[level].values()) for level in levels}

    @cache
    def score_word(word):
        for level in levels:
            if known := [
                counts[level][f]
                for f in extract_features(word, level)
                if f in counts[level]
            ]:
                scaled = np.array(known) / totals[level] * totals[level].sum() * 10
                return np.log10(np.maximum(scaled, 1)).mean(axis=0)
        return np.zeros(len(languages))

    actual = collect_by_key(
        queries.document_languages(spark, str(data_root / "sf0.001")), "doc_id"
    )
    for doc_id, _, text in docs:
        expected = ("und", 0)
        if words := letter_runs(text):
            odds = 10 ** np.mean([score_word(word) for word in words], axis=0)
            expected = (
                languages[odds.argmax()],
                pytest.approx(odds.max() / odds.sum(), abs=1e-5),
            )
        assert actual[doc_id][1:] == (is_held_out(doc_id), *expected)


def test_severity_scoring_and_feature_selection_match_reference(
    spark, data_dir, stored, monkeypatch
):
    def extract_features(text):
        words = letter_runs(text)
        counts = Counter([*words, *(f"{word[:4]}-" for word in words)])
        length_bucket = sum(len(words) >= 64 << step for step in range(6))
        return {name: min(count, 3) for name, count in counts.items()} | {
            "#length": length_bucket
        }

    models, score_fn = [], toxicity.score_severity
    monkeypatch.setattr(
        toxicity,
        "score_severity",
        lambda *args: models.append(args[1]) or score_fn(*args),
    )
    actual = collect_by_key(
        queries.toxicity_severity(spark, data_dir), "doc_id", "expected_severity"
    )
    (model,), texts = models, dict(stored("documents", "doc_id", "text"))
    weights = dict(zip(model.features.to_pylist(), model.weights, strict=True))
    for doc_id, text in texts.items():
        score = sum(
            weights.get(name, 0) * count
            for name, count in extract_features(text).items()
        )
        assert actual[doc_id] == pytest.approx(
            1 / (1 + math.exp(model.thresholds[0] - score))
        )

    labels = stored("labels", "doc_id", "toxic")
    train_set = {
        (toxic, texts[n])
        for n, toxic in labels
        if toxic is not None and not is_held_out(n)
    }
    grades, doc_features = zip(
        *((toxic, extract_features(text)) for toxic, text in train_set), strict=True
    )
    assert len(weights) > 1
    for name in weights.keys() - {"#length"}:
        present = [name in features for features in doc_features]
        assert (
            sum(present) >= 3
            and len(doc_features) * np.corrcoef(present, grades)[0, 1] ** 2 >= 15 - 1e-6
        )


def test_tie_resolves_to_lower_grade():
    model = toxicity.SeverityModel(
        np.array([0, 1]), np.zeros(1), pa.array(["bad"]), np.ones(1)
    )
    predicted = model.predict(pa.array(["even", "bad"]))
    assert predicted.field("grade").to_pylist() == [0, 1]
    assert predicted.field("expected_severity")[0].as_py() == 0.5
