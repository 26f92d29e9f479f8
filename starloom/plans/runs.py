"""The run log that every job writes to its output directory."""

from __future__ import annotations

import logging
import uuid
from contextlib import ExitStack
from datetime import datetime, timezone
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.quality.gates import penalty_score
from starloom.session import scratch_scope
from starloom.sources.store import TableStore

RUN_LOG = "run_log"
GATES_TABLE = "quality_gates"

logger = logging.getLogger(__name__)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the library."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_job_id(job: str) -> str:
    """Return a unique run ID that sorts by start time."""
    return f"{job}-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class JobRun:
    """Context manager that tracks a single job run.

    On exit, including on failure, it writes ``run_log.json`` with the status, timings, row counts
    of the tables written to ``store`` and any recorded metadata. Exceptions propagate. Failed gates
    and checks are logged but do not fail the job. Tables staged during the run are removed.
    """

    def __init__(
        self, spark: SparkSession, job: str, output: str, job_id: str | None = None
    ):
        self.store = TableStore(spark, output)
        self.job = job
        self.job_id = job_id or new_job_id(job)
        self.started_at = utc_now()
        self._recorded: dict[str, Any] = {}
        self._scratch = ExitStack()

    def record(self, **facts: Any) -> None:
        """Add small metadata values to the run log."""
        self._recorded.update(facts)

    def record_gates(
        self, results_df: DataFrame, with_penalty_score: bool = False
    ) -> None:
        """Write gate results to a table and the run log, optionally logging their penalty score."""
        self.store.write(GATES_TABLE, results_df, "json")
        failure_count = self.record_checks("gates", self.store[GATES_TABLE])
        if with_penalty_score:
            self.record(quality_score=penalty_score(failure_count))

    def record_checks(self, log_key: str, results_df: DataFrame) -> int:
        """Record check results (one row per check) and return the number of failures."""
        checks = [row.asDict() for row in results_df.collect()]
        self.record(**{log_key: checks})
        failed_checks = [check for check in checks if check["passed"] is False]
        for check in failed_checks:
            logger.warning("%s failed a check: %s", self.job_id, check)
        return len(failed_checks)

    def __enter__(self) -> JobRun:
        logger.info("%s writes to %s", self.job_id, self.store.root)
        self._scratch.enter_context(scratch_scope(self.store.spark))
        return self

    def __exit__(
        self,
        error_type: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        finished_at = utc_now()
        log = {
            "job": self.job,
            "job_id": self.job_id,
            "status": "completed" if error is None else "failed",
            "error": None if error is None else f"{error_type.__name__}: {error}",
            "started_at": self.started_at.isoformat(),
            "finished_at": finished_at.isoformat(),
            "duration_seconds": max(
                0.0, (finished_at - self.started_at).total_seconds()
            ),
            "rows": self.store.row_counts,
        }
        with self._scratch:
            self.store.write_document(RUN_LOG, log | self._recorded)
