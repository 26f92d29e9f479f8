"""Training data pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Run it as ``spark-submit corpus_pipeline.py <input directory> <new output directory>``.
With ``--keep-stages``, each stage's output is persisted so that an interrupted run can resume.

Each stage takes a session, the previous stage's output and the input directory. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output, and
texts are never truncated, regardless of length.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import bpe, decontamination, host_rules, simhash, substrings
from starloom.llm.distribution import releasing_shuffles
from starloom.llm.tables import read_table, compute_table_signature
from starloom.llm.tokenizer import Tokenizer
from starloom.plans.runs import JobRun
from starloom.session import build_session, restage, scratch_scope
from starloom.sources.store import TableStore

INPUT_TABLES = ("documents", "benchmark")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, short, repetitive or from a rejected source.

    A null source is never rejected. Duplicate rows are either all kept or all dropped.
    """
    return host_rules.drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates with SimHash, keeping the lowest-id row of each cluster.

    Null ids sort last. Texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first occurrence.

    Documents that become too short for the quality rules are dropped. Rows with a null id or text
    pass through unchanged, and duplicate rows have the same passages removed.
    """
    return substrings.drop_duplicate_substrings(
        docs, window=20, min_words=host_rules.QualityRules().min_words
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Only the text is checked. Rows with null or empty text are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are preserved.
    """
    return bpe.round_trip_documents(docs, Tokenizer.from_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage.

    Each result replaces the previous one, so scratch space holds at most two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage_fn in STAGES:
            docs = restage(docs, partial(stage_fn, spark, sf_dir=sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the same stages as ``run``, persisting each result as the table ``<output>/<stage>``.

    Stages completed by a previous run are skipped, so an application failure loses at most one
    stage. The run log records the document count after each stage. Raises ``ValueError`` if
    ``output`` was initialized with different input files.
    """
    _bind_output_to_inputs(TableStore(spark, output), sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    with JobRun(spark, "corpus_pipeline", output) as job, releasing_shuffles(spark):
        doc_counts = {"documents": docs.count()}
        job.record(kept=doc_counts)
        for name, stage_fn in STAGES:
            # Running a stage invalidates the stored output of all downstream stages.
            if job.store.row_counts or name not in job.store:
                with scratch_scope(spark):
                    job.store.write(name, stage_fn(spark, docs, sf_dir))
            docs = job.store[name]
            doc_counts[name] = docs.count()
    return docs


def _bind_output_to_inputs(store: TableStore, sf_dir: str) -> None:
    """Record the input table signatures on the first run and validate them on later runs."""
    signatures = {
        name: compute_table_signature(store.spark, sf_dir, name)
        for name in INPUT_TABLES
    }
    stored_signatures = store.read_document("inputs")
    if stored_signatures is None:
        store.write_document("inputs", signatures)
    elif stored_signatures != signatures:
        raise ValueError(
            f"{store.root} was begun with other input files. Use a new folder."
        )


def main() -> None:
    """Run the pipeline from the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a run to go on with")
    parser.add_argument(
        "--keep-stages", action="store_true", help="store a table for every stage"
    )
    args = parser.parse_args()
    if args.keep_stages:
        run_resumable(build_session(), args.input, args.output)
    else:
        run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
