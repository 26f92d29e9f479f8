"""Tests that scratch cleanup deletes staged tables once unused and never deletes other data."""

from functools import partial

import pytest

from starloom import files
from starloom.operators.components import connected_components
from starloom.plans.runs import JobRun
from starloom.session import restage, run_concurrently, scratch_scope, stage
from tests.compare import collect_sorted_rows


def test_scratch_scope_removes_only_its_own_tables_across_threads(spark, new_scratch):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        outer_df = stage(unscoped_df)
        with scratch_scope(spark):
            run_concurrently(spark, [partial(stage, outer_df)] * 2)
            assert len(new_scratch()) == 4
        assert outer_df.count() == 3
    assert len(new_scratch()) == 1 and unscoped_df.count() == 3


def test_failed_job_cleans_up_scratch_and_keeps_output_and_log(
    spark, tmp_path, new_scratch
):
    with pytest.raises(InterruptedError), JobRun(spark, "job", tmp_path) as run:
        run.store.write("numbers", stage(spark.range(3)))
        raise InterruptedError
    assert not new_scratch()
    assert run.store["numbers"].count() == 3
    assert run.store.read_document("run_log")["status"] == "failed"


def test_restage_keeps_only_latest_table_and_preserves_source(
    spark, tmp_path, new_scratch
):
    spark.range(2).write.parquet(str(tmp_path / "input"))
    df = source_df = spark.read.parquet(str(tmp_path / "input"))
    for _ in range(3):
        df = restage(
            df, lambda previous_df: stage(previous_df).selectExpr("id + 1 AS id")
        )
    assert len(new_scratch()) == 1
    assert collect_sorted_rows(df) == [(3,), (4,)] and source_df.count() == 2


def test_connected_components_keeps_only_final_staged_table(spark, new_scratch):
    edges_df = spark.range(8).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == [
        (node, 0) for node in range(1, 9)
    ]
    assert len(new_scratch()) == 1


def test_remove_now_ignores_non_scratch_directories(spark, tmp_path):
    files.remove_now(spark, str(tmp_path))
    assert tmp_path.exists()
