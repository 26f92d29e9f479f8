"""Test the corpus pipeline end to end with documents that exercise every stage."""

import hashlib
import json

import pytest
from pyspark import TaskContext

import corpus_pipeline
from starloom.llm.tables import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.llm.made_up import random_text


def write_tables(table, folder, rows, extra_columns=""):
    table(SCHEMAS["documents"] + extra_columns, rows).write.parquet(
        str(folder / "documents.parquet")
    )
    items = table(SCHEMAS["benchmark"], [(1, random_text(50, 30)), (None, None)])
    items.write.parquet(str(folder / "benchmark.parquet"))


def run(spark, table, folder, rows, extra_columns=""):
    write_tables(table, folder, rows, extra_columns)
    return corpus_pipeline.run(spark, str(folder))


def fail_first_attempt(stage_fn):
    """Wrap a stage so each task reading its input fails its first attempt after one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("A failure made up for the test.")

    return lambda spark, docs, sf_dir: stage_fn(
        spark, docs.mapInArrow(inject_failure, docs.schema), sf_dir
    )


@pytest.mark.parametrize("tasks_fail", [False, True])
def test_pipeline_applies_all_stages(
    spark, table, tmp_path, monkeypatch, new_scratch, tasks_fail
):
    if tasks_fail:
        stages = [
            (name, fail_first_attempt(stage_fn))
            for name, stage_fn in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    original = random_text(1, 400_000)
    passage = random_text(2, 60)
    texts = [
        (1, original),
        (2, original + " nearly"),
        (3, "too short"),
        (4, None),
        (5, f"{random_text(5, 300)}\n{passage}"),
        (6, f"{passage}\n{random_text(6, 300)}"),
        (7, f"{random_text(7, 100)} {random_text(50, 12)}"),
        (8, random_text(8, 100)),
        (8, random_text(8, 100)),
        (None, random_text(9, 100)),
        (10, "spam and eggs " * 40),
        (11, f"{passage} leaves only a stub"),
    ]
    rows = [(doc_id, text, None, None, None, "k", 0, 0) for doc_id, text in texts]
    result = run(spark, table, tmp_path, rows, ", key string, spans int, text_hash int")
    expected = [texts[9], texts[0], texts[4], (6, random_text(6, 300)), texts[7]]
    assert collect_sorted_rows(result, "doc_id", "decoded_sha256") == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    assert len(new_scratch()) == 1


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    assert run(spark, table, tmp_path, []).count() == 0


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, table, tmp_path, monkeypatch, new_scratch
):
    def interrupt(*_):
        raise InterruptedError

    def resume(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["rules", "leaks"], stages))
        )
        return corpus_pipeline.run_resumable(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    texts = [
        random_text(1, 100),
        "too short",
        f"{random_text(2, 100)} {random_text(50, 12)}",
    ]
    write_tables(
        table, tmp_path, [(n, text, None, None, None) for n, text in enumerate(texts)]
    )
    with pytest.raises(InterruptedError):
        resume(corpus_pipeline.quality_rules, interrupt)
    assert collect_sorted_rows(
        resume(interrupt, corpus_pipeline.decontaminate), "doc_id"
    ) == [(0,)]
    log = json.loads((tmp_path / "output" / "run_log.json").read_text())
    assert log["kept"] == {"documents": 3, "rules": 2, "leaks": 1}
    assert not new_scratch()

    new_items = table(SCHEMAS["benchmark"], [(2, "a new item")])
    new_items.write.parquet(str(tmp_path / "benchmark.parquet"), "append")
    with pytest.raises(ValueError, match="other input files"):
        resume(interrupt, interrupt)
