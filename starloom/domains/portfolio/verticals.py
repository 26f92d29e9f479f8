"""Shared entry point for the four daily snapshot jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import files
from starloom.domains.crypto.snapshots import COIN_SNAPSHOT
from starloom.domains.games.snapshot import GAMING_SNAPSHOT
from starloom.domains.media.popularity import MEDIA_SNAPSHOT
from starloom.domains.sports.standings import BETTING_SNAPSHOT
from starloom.functions.expressions import alias_columns
from starloom.plans.runs import RUN_LOG, JobRun, new_job_id
from starloom.plans.snapshot import SnapshotJob
from starloom.session import run_concurrently
from starloom.sources.extracts import read_extract
from starloom.sources.store import TableStore

VERTICALS = {
    job.name: job
    for job in (GAMING_SNAPSHOT, COIN_SNAPSHOT, BETTING_SNAPSHOT, MEDIA_SNAPSHOT)
}
RUN_SCHEMA = """
    job string, job_id string, status string, error string, started_at timestamp_ntz,
    duration_seconds double, rows map<string, bigint>, entities bigint, fact_rows bigint"""

logger = logging.getLogger(__name__)


def run_verticals(
    spark: SparkSession,
    data_dir: str,
    output: str,
    verticals: Sequence[str] = tuple(VERTICALS),
) -> DataFrame:
    """Run the snapshot jobs concurrently and return their run logs.

    Each job writes to ``<output>/<vertical>/<job id>``. A vertical that raises an error or has
    no entities is logged as failed and does not stop the others.
    """
    if unknown := set(verticals) - set(VERTICALS):
        raise ValueError(f"Unknown verticals: {', '.join(sorted(unknown))}")
    jobs = [
        partial(_run_vertical, spark, data_dir, output, VERTICALS[name])
        for name in verticals
    ]
    runs = _read_logs(spark, run_concurrently(spark, jobs))
    TableStore(spark, output).write_document(
        "summary", summarize_runs(runs).first().asDict()
    )
    return runs


def read_run_history(spark: SparkSession, output: str) -> DataFrame:
    """Return all run logs stored under ``output``."""
    return _read_logs(spark, [files.join(output, "*", "*")])


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Count runs by status and sum the rows written by completed runs."""
    row_count_expr = (
        "aggregate(map_values(rows), 0L, (so_far, count) -> so_far + count)"
    )
    return runs.select(
        *alias_columns(
            total_jobs="count(*)",
            completed="count_if(status = 'completed')",
            failed="count_if(status = 'failed')",
            total_rows=f"coalesce(sum({row_count_expr}) FILTER (WHERE status = 'completed'), 0)",
        )
    )


def _run_vertical(
    spark: SparkSession, data_dir: str, output: str, job: SnapshotJob
) -> str:
    job_id = new_job_id(job.name)
    run_dir = files.join(output, job.name, job_id)
    try:
        with JobRun(spark, job.name, run_dir, job_id) as run:
            run.record(entities=0, fact_rows=0)
            job.publish(
                run, *(read_extract(spark, data_dir, name) for name in job.inputs)
            )
            entity_count = run.store[job.fact].select(*job.entity).distinct().count()
            if entity_count == 0:
                raise ValueError(f"The {job.name} vertical has no entities.")
            run.record(entities=entity_count, fact_rows=run.store.row_counts[job.fact])
    except Exception:
        logger.exception("%s failed; the other verticals go on", job_id)
    return run_dir


def _read_logs(spark: SparkSession, run_dirs: Sequence[str]) -> DataFrame:
    paths = [files.join(run_dir, f"{RUN_LOG}.json") for run_dir in run_dirs]
    return spark.read.json(paths, RUN_SCHEMA, multiLine=True)
