"""Predefined reports over the corpus tables. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm import (
    bpe,
    collocations,
    decontamination,
    host_rules,
    language,
    pii,
    search,
    simhash,
    style_tree,
    substrings,
    token_counts,
    toxicity,
)
from starloom.llm.pii_candidates import PII_KINDS
from starloom.llm.pii_examples import generate_synthetic_examples
from starloom.llm.tables import read_table
from starloom.llm.tokenizer import Tokenizer

# Predicate for the 25% of documents held out from classifier training for evaluation.
HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document and host rules."""
    return host_rules.evaluate_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram with quantiles and the tokens retained at each limit."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.length_profile(
        token_counts.length_histogram(docs, Tokenizer.from_file())
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model fitted on the labelled training split.

    The severity grades are the values of ``toxic`` in the labels table. Their number is not fixed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grades = (
        read_table(spark, data_dir, "labels")
        .where(f"toxic IS NOT NULL AND NOT {HELD_OUT}")
        .selectExpr("doc_id", "toxic AS grade")
    )
    model = toxicity.train_severity_model(docs, grades)
    return toxicity.score_severity(docs, model).withColumn("held_out", F.expr(HELD_OUT))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(f"NOT {HELD_OUT}"))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", *alias_columns(held_out=HELD_OUT), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip_documents(docs, Tokenizer.from_file()).drop("token_ids")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by substring deduplication and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.expr("ifnull(text, '')"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        *alias_columns(kept_sha256=F.sha2(normalized_text, 256)),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2 to 5 words, at least 100 occurrences)."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches.

    The remaining spans come from a model trained on synthetic PII inserted into corpus text.
    """

    def format_spans_sql(findings: str) -> str:
        return f"concat_ws(',', transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end)))"

    docs = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.train_span_model(generate_synthetic_examples(docs))
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(base, f -> f.kind = '{kind}')))"
        for kind in PII_KINDS
    }
    return detections.select(
        "*", *alias_columns(base="filter(findings, f -> f.by_rule)")
    ).select(
        "doc_id",
        *alias_columns(
            **counts,
            base_sha256=f"sha2({format_spans_sql('base')}, 256)",
            spans=format_spans_sql("findings"),
        ),
        *alias_columns(n_added="bigint(size(findings) - size(base))"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    index = search.build_index(read_table(spark, data_dir, "documents"))
    return search.search(index, read_table(spark, data_dir, "benchmark"))
