"""Directory-based storage for a job's output: named tables and small JSON documents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from starloom import files
from starloom.functions.expressions import alias_columns, quoted
from starloom.session import run_concurrently
from starloom.sources.formats import (
    WRITE_OPTIONS,
    FileFormat,
    has_line_break,
    read_files,
    read_written_csv,
)

VALID_NAME = re.compile(r"[A-Za-z0-9][\w-]*(/[A-Za-z0-9][\w-]*)*")
# Commit marker, written to a table's directory after the data. Holds all metadata needed to read it.
LAYOUT_FILE = "_layout.json"
# Maximum data file size, exceeded only if a single row is larger.
MAX_FILE_BYTES = 1 << 30


class TableStore:
    """Reads and writes tables as subdirectories of ``root``.

    An overwrite goes to a versioned directory next to the old one, and readers use the latest
    complete version. An interruption at any step therefore leaves either the old or the new table
    readable. Where renames are atomic, the new version then moves to the unversioned path. No
    version is deleted: previous ones move to ``_replaced`` and failed ones to ``_incomplete``.
    Spark's readers skip both directories, and their retention is left to the owner of ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._row_counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        """Validate a name and return its unversioned path."""
        if not VALID_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a table name.")
        return files.join(self.root, name)

    def folder(self, name: str) -> str:
        """Return the directory of a table's current version."""
        versions = self._versions(name)
        newest_first = (versions[version] for version in sorted(versions, reverse=True))
        return next(filter(self._is_complete, newest_first), self.path(name))

    @property
    def row_counts(self) -> dict[str, int]:
        """Row counts of the tables written by this instance, keyed by table name."""
        return dict(sorted(self._row_counts.items()))

    def __contains__(self, name: str) -> bool:
        """Return whether a complete version of the table exists."""
        return self._is_complete(self.folder(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, preserving the types and column order it was written with."""
        folder = self.folder(name)
        if not self._is_complete(folder):
            raise FileNotFoundError(
                f"There is no complete table {name} in {self.root}."
            )
        layout = files.read_json(self.spark, files.join(folder, LAYOUT_FILE))
        schema = StructType.fromJson(layout["schema"])
        if layout["format"] == "csv":
            df = read_written_csv(
                self.spark, folder, schema, layout.get("multi_line", True)
            )
        else:
            df = read_files(self.spark, folder, layout["format"], schema)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> int:
        """Write a table and return its row count, observed during the write.

        Files are sized from an estimated row size. If any file is too large, the table is rewritten
        using the measured row size and the previous attempt is deleted.
        """

        def write_files(df: DataFrame, folder: str, rows_per_file: int) -> None:
            write_options = (
                WRITE_OPTIONS[file_format]
                | options
                | {"maxRecordsPerFile": str(rows_per_file)}
            )
            df.write.options(**write_options).save(
                folder, file_format, partitionBy=partition_by
            )

        observation, rows_per_file = (
            Observation(),
            MAX_FILE_BYTES // rows._jdf.schema().defaultSize() or 1,
        )
        metrics = {"rows": "count(*)"}
        # Single-column CSV always needs multiline mode, or Spark treats blank values as empty lines.
        if file_format == "csv" and len(rows.columns) - len(partition_by) > 1:
            metrics["multi_line"] = f"count_if({has_line_break(rows.schema)}) > 0"
        with self._replacing(name) as folder:
            write_files(
                rows.observe(observation, *alias_columns(**metrics)),
                folder,
                rows_per_file,
            )
            while rows_per_file > 1 and self._has_oversized_file(folder):
                with self._set_aside(folder) as attempt_path:
                    attempt_df = read_files(
                        self.spark, attempt_path, file_format, rows.schema
                    )
                    rows_per_file = _estimate_rows_per_file(attempt_df)
                    write_files(attempt_df, folder, rows_per_file)
            layout = {
                "format": file_format,
                "schema": rows.schema.jsonValue(),
                **observation.get,
            }
            files.publish_json(self.spark, files.join(folder, LAYOUT_FILE), layout)
        self._row_counts[name] = observation.get["rows"]
        return self._row_counts[name]

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: FileFormat = "parquet",
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Write independent tables concurrently. ``partition_by`` is keyed by table name."""
        partition_columns = partition_by or {}
        write_tasks = [
            partial(self.write, name, df, file_format, partition_columns.get(name, ()))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def write_derived(
        self,
        source: DataFrame,
        builders: Mapping[str, Callable[[DataFrame], DataFrame]],
        file_format: FileFormat = "parquet",
    ) -> None:
        """Build and write several tables from one source concurrently."""

        def build_and_write(name: str) -> None:
            self.write(name, builders[name](source), file_format)

        run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Write ``<name>.json``."""
        files.write_json(self.spark, f"{self.path(name)}.json", document)

    def read_document(self, name: str) -> dict[str, Any] | None:
        """Read ``<name>.json``, or return ``None`` if it does not exist."""
        path = f"{self.path(name)}.json"
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def _versions(self, name: str) -> dict[int, str]:
        """Return a table's directories keyed by version. The unversioned path is version 0."""
        parent, _, basename = self.path(name).rpartition("/")
        pattern = re.compile(rf"{re.escape(basename)}(?:\.v(\d+))?")
        matches = filter(
            None, map(pattern.fullmatch, files.list_names(self.spark, parent))
        )
        return {int(match[1] or 0): files.join(parent, match[0]) for match in matches}

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, files.join(folder, LAYOUT_FILE))

    def _has_oversized_file(self, folder: str) -> bool:
        size_fns = (files.total_bytes, files.largest_file_bytes)
        return all(size_fn(self.spark, folder) > MAX_FILE_BYTES for size_fn in size_fns)

    @contextmanager
    def _set_aside(self, output_path: str) -> Iterator[str]:
        """Move this write's output to a temporary path, yield that path and then delete it."""
        attempt_path = f"{output_path}.attempt-{uuid.uuid4().hex}"
        files.rename(self.spark, output_path, attempt_path)
        files.remove_on_exit(self.spark, attempt_path)
        yield attempt_path
        files.remove_now(self.spark, attempt_path)

    @contextmanager
    def _replacing(self, name: str) -> Iterator[str]:
        """Yield the output directory for a table, then archive its previous versions."""
        base_path = self.path(name)
        previous_versions = self._versions(name)
        if not previous_versions:
            yield base_path
            return
        next_version_path = f"{base_path}.v{max(previous_versions) + 1}"
        yield next_version_path
        for folder in previous_versions.values():
            archive_folder = "_replaced" if self._is_complete(folder) else "_incomplete"
            archive_path = files.join(
                self.root, archive_folder, f"{name}-{uuid.uuid4().hex[:12]}"
            )
            files.rename(self.spark, folder, archive_path)
        if files.renames_atomically(self.spark, base_path):
            files.rename(self.spark, next_version_path, base_path)


def _estimate_rows_per_file(stored: DataFrame) -> int:
    """Estimate how many rows fill half of ``MAX_FILE_BYTES``.

    Uses the largest average row size among the oversized files.
    """
    file_stats_df = stored.groupBy("_metadata.file_path", "_metadata.file_size").count()
    oversized_df = file_stats_df.where(f"file_size > {MAX_FILE_BYTES}")
    bytes_per_row = (
        oversized_df.selectExpr("max(file_size / count)").first()[0] or MAX_FILE_BYTES
    )
    return int(MAX_FILE_BYTES / 2 / bytes_per_row) or 1


# Any lookup of tables by name: a star schema that is either stored or held as lazy DataFrames.
Tables = TableStore | Mapping[str, DataFrame]
