"""Jobs that write an extract to a verifiable archive and audit the archive's integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.plans.runs import JobRun
from starloom.sources.extracts import read_extract
from starloom.sources.partitions import PartitionedTable
from starloom.sources.store import TableStore

AUDIT_TABLE = "partition_audit"


def archive_extract(
    spark: SparkSession,
    source: str,
    output: str,
    extract: str,
    partition_by: Sequence[str],
) -> PartitionedTable:
    """Append an extract's new partitions to an archive and update its manifest."""
    archive = PartitionedTable(spark, output)
    with JobRun(spark, "archive", output) as run:
        added_partitions = archive.append(
            read_extract(spark, source, extract), partition_by
        )
        run.record(partitions=added_partitions, manifest=archive.version)
    return archive


def audit_archive(
    spark: SparkSession, source: str, output: str, manifest: int | None = None
) -> TableStore:
    """Report which partitions of an archive are intact, changed, missing or unlisted."""
    with JobRun(spark, "archive_audit", output) as run:
        run.store.write(
            AUDIT_TABLE, PartitionedTable(spark, source).verify(manifest), "json"
        )
        run.record(
            partitions=dict(run.store[AUDIT_TABLE].groupBy("status").count().collect())
        )
    return run.store
