"""A keyed merge-on-read table on plain Parquet, updated by appending only the changed rows."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from starloom import files
from starloom.functions.expressions import alias_columns, sql_in, quoted
from starloom.operators.joins import lookup
from starloom.operators.selection import last_per_key, union_by_name
from starloom.session import MAX_CONCURRENT_JOBS, run_concurrently, scratch_scope, stage
from starloom.sources.key_index import SLICE, KeyIndex, KeyLayout, Scan

# When a partition has this many change sets at one level, they are compacted into one at the next
# level. Write and read amplification therefore grow only logarithmically with the commit count.
MAX_CHANGE_SETS = 10


@dataclass(frozen=True)
class Commit:
    """A committed change set and the metadata needed to read the table snapshot at that version.

    ``live`` maps each partition to the folder and compaction level of each active change set.
    ``layouts`` maps the folder of each indexed change set to its ``KeyLayout``.
    ``progress`` holds job-defined input state, such as the offsets merged so far.
    """

    version: int = 0
    label: str | None = None
    rows: int = 0
    counts: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    folder: str | None = None
    touched: Sequence[str] = ()
    live: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    layouts: Mapping[str, Mapping] = field(default_factory=dict)


class StagedBatch(NamedTuple):
    """Staged rows to merge, their row count, and the matching rows already in the table."""

    rows: DataFrame
    size: int
    stored: DataFrame


class ChangeLogTable:
    """A folder of change sets, read as the latest row for each key.

    A change set becomes visible only once its commit record exists, and files are immutable, so an
    interrupted write leaves the previous snapshot readable. Opening the table reads only the latest
    commit record. ``partition`` is a SQL expression over the keys whose values are valid folder
    names, such as a date. Partitions are read and compacted independently. Concurrent writers are
    not supported.

    ``index`` lists columns that are immutable for a key. Large change sets, including those
    produced by compaction, are clustered by them so that lookups skip files that cannot match.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: str,
        partition: str = "0",
        index: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = str(root)
        self.keys = list(keys)
        self.schema = schema
        self._part = f"string({partition})"
        self._fields = StructType.fromDDL(schema)
        index_schema = StructType([self._fields[name] for name in index])
        self._index = KeyIndex(spark, self.root, index_schema) if index else None

    @cached_property
    def head(self) -> Commit:
        """The latest commit, cached on first access and then updated only by this instance."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_unused)
        return self._read_record(latest_version) if latest_version else Commit()

    @property
    def commits(self) -> list[Commit]:
        """All commits, oldest first. Unlike other operations, this reads every commit record."""
        return [self._read_record(version + 1) for version in range(self.head.version)]

    def current(
        self,
        partitions: Iterable[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Only files in ``partitions`` are read. ``matching`` filters rows before deduplication, so
        its columns must be immutable for a key. If it includes all index columns, files with no
        matching rows are skipped.
        """
        live = self.head.live
        selected_parts = (
            live if partitions is None else live.keys() & map(str, partitions)
        )
        folders = {part: live[part] for part in selected_parts}
        df = (
            self._read(folders) if matching is None else self._search(matching, folders)
        )
        return self._latest(df, folders)

    def candidates(self, keys: DataFrame, size: int) -> DataFrame:
        """Return a superset of ``current(matching=keys)``, given an estimated key count ``size``.

        The result may include a few rows for other keys, even stale ones, so the caller must join
        on ``keys``. In exchange, a large table is filtered at scan time regardless of key count.
        """
        live = self.head.live
        if not self._is_searchable(keys, live):
            return self.current(matching=keys)
        is_dense = self._index.is_dense(
            size, (KeyLayout(**x) for x in self.head.layouts.values())
        )
        df = self._read(live) if is_dense else self._read_around(keys, live)
        return self._latest(self._index.sift(df, keys, size), live)

    def meet(self, rows: DataFrame, on: Sequence[str] = ()) -> StagedBatch:
        """Stage ``rows`` and look up existing rows by the ``on`` columns (default: table keys)."""
        observation = Observation()
        metrics = alias_columns(size="count(*)", parts=f"collect_set({self._part})")
        staged_df = stage(rows.observe(observation, *metrics), session=self.spark)
        existing_df = self.current(
            observation.get["parts"], staged_df.select(*on or self.keys)
        )
        return StagedBatch(staged_df, observation.get["size"], existing_df)

    def last_changes(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._read({part: [self.head.folder] for part in self.head.touched})

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows written by commits after ``version``, including tombstones."""
        folders = defaultdict(list)
        for commit in map(self._read_record, range(version + 1, self.head.version + 1)):
            for part in commit.touched:
                folders[part].append(commit.folder)
        return self._read(folders)

    def commit(
        self,
        label: str,
        changes_df: DataFrame,
        counts: Callable[[], Mapping[str, int]] = dict,
        progress: Mapping[str, int] | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Upsert rows with unique keys, unless the latest commit already has this ``label``.

        A row whose optional ``is_removed`` column is true deletes its key. ``counts`` is called
        after the write and its metrics are saved in the commit record. ``progress`` is merged into
        the stored progress. Indexed tables size their key ranges from ``expected_rows``; if it is
        omitted, the rows are staged and counted first.
        """
        if label == self.head.label:
            return
        with scratch_scope(self.spark):
            if self._index and expected_rows is None:
                changes_df = stage(self._stored_columns(changes_df))
                expected_rows = changes_df.count()
            written = self._write(changes_df, expected_rows or 0)
        self._publish(
            replace(
                written, label=label, counts=dict(counts()), progress=progress or {}
            )
        )

    def forget(self, is_expired: Callable[[str], bool]) -> None:
        """Drop expired partitions without reading them. The next commit persists the change."""
        live = {
            part: folders
            for part, folders in self.head.live.items()
            if not is_expired(part)
        }
        self.head = replace(self.head, live=live)

    def commit_series(self, series: Sequence[tuple[Commit, DataFrame]]) -> None:
        """Commit change sets in order, each with the label, counts and progress of its ``Commit``.

        Change sets are written concurrently, so they must not depend on each other's commits.
        ``Commit.rows`` gives the expected row count of each.
        """
        for start in range(0, len(series), MAX_CONCURRENT_JOBS):
            batch = series[start : start + MAX_CONCURRENT_JOBS]
            writes = [
                partial(self._write, changes_df, planned.rows, version_offset)
                for version_offset, (planned, changes_df) in enumerate(batch, 1)
            ]
            for (planned, _), written in zip(
                batch, run_concurrently(self.spark, writes), strict=True
            ):
                metadata = {"counts": planned.counts, "progress": planned.progress}
                self._publish(replace(written, label=planned.label, **metadata))

    def commit_each(self, changes_df: DataFrame, label: str) -> Iterator[Commit]:
        """Write rows in one job, then commit each partition separately and yield its commit.

        The ``label`` column names each partition. Row counts are saved in ``progress`` by name.
        """
        written = self._write(changes_df)
        written_df = self._read({part: [written.folder] for part in written.touched})
        counts_df = written_df.groupBy(label, *alias_columns(part=self._part)).count()
        for name, part, row_count in sorted(counts_df.collect()):
            self._publish(
                Commit(
                    0, name, row_count, {}, {name: row_count}, written.folder, [part]
                )
            )
            yield self.head

    def _publish(self, commit: Commit) -> None:
        """Add a written change set to the snapshot, compact if needed, and publish the commit."""
        live, layouts = dict(self.head.live), {**self.head.layouts, **commit.layouts}
        live |= {
            part: {**live.get(part, {}), commit.folder: 0} for part in commit.touched
        }
        self._compact(live, layouts, commit.touched)
        live_folders = {folder for folders in live.values() for folder in folders}
        commit = replace(
            commit,
            version=self.head.version + 1,
            progress={**self.head.progress, **commit.progress},
            live=live,
            layouts={
                name: layout for name, layout in layouts.items() if name in live_folders
            },
        )
        files.publish_json(
            self.spark, self._record_path(commit.version), asdict(commit)
        )
        self.head = commit

    def _compact(
        self, live: dict, layouts: dict, touched: Iterable[str], level: int = 0
    ) -> None:
        """Compact ``level`` in each touched partition where it is full, then recurse to the next.

        Key ranges are resized for the compacted set, so file sizes stay bounded as the table grows.
        """
        at_level = {
            part: [name for name, lvl in live[part].items() if lvl == level]
            for part in touched
        }
        full = {
            part: names
            for part, names in at_level.items()
            if len(names) >= MAX_CHANGE_SETS
        }
        if not full:
            return
        # Tombstones must be retained as long as an older change set may contain their keys.
        can_purge = sql_in(
            self._part, [part for part in full if len(full[part]) == len(live[part])]
        )
        df = self._read(full)
        latest_df = last_per_key(df, self.keys, ["_version"]).where(
            f"NOT (is_removed AND {can_purge})"
        )
        merged = self._write(latest_df, df.count() if self._index else 0)
        layouts |= merged.layouts
        for part in full:
            older = {name: lvl for name, lvl in live[part].items() if lvl > level}
            live[part] = (
                older | {merged.folder: level + 1} if part in merged.touched else older
            )
        self._compact(live, layouts, full, level + 1)

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        is_removed = "is_removed" if "is_removed" in df.columns else "false"
        return df.selectExpr(
            *map(quoted, self._fields.names), f"{is_removed} AS is_removed"
        )

    def _write(self, changes_df: DataFrame, size: int = 0, ahead: int = 1) -> Commit:
        """Write a change set and return its unpublished commit metadata.

        ``size`` is the estimated row count and ``ahead`` is the version offset from ``head``.
        """
        version = self.head.version + ahead
        folder = f"changes/{version:08d}-{uuid.uuid4().hex[:8]}"
        df = self._stored_columns(changes_df)
        df = df.selectExpr("*", f"{version} AS _version", f"{self._part} AS part")
        if self._index and self._index.pays_for(size):
            count, layout = self._index.write(df, size, folder)
            layouts = {folder: asdict(layout)}
            return Commit(
                rows=count, folder=folder, touched=list(layout.filled), layouts=layouts
            )
        observation = Observation()
        path = files.join(self.root, folder)
        df.observe(observation, *alias_columns(rows="count(*)")).write.parquet(
            path, partitionBy="part"
        )
        parts = [
            name.removeprefix("part=") for name in files.list_names(self.spark, path)
        ]
        return Commit(rows=observation.get["rows"], folder=folder, touched=parts)

    def _read(self, folders: Mapping[str, Iterable[str]]) -> DataFrame:
        """Read the change set folders listed for each partition."""
        paths = (f"{name}/part={part}" for part in folders for name in folders[part])
        return self._scan(paths).drop(SLICE)

    def _search(
        self, keys: DataFrame, folders: Mapping[str, Iterable[str]]
    ) -> DataFrame:
        """Read the rows matching ``keys``, pruning files and pages where the index allows."""
        if not self._is_searchable(keys, folders):
            return lookup(self._read(folders), keys, keys.columns, "left_semi")
        # Avoid a semi join: Spark would repeat it for each scan, with all keys and low parallelism.
        return lookup(
            self._read_around(keys, folders), keys.distinct(), keys.columns, "inner"
        )

    def _is_searchable(
        self, keys: DataFrame, folders: Mapping[str, Iterable[str]]
    ) -> bool:
        covers_index = self._index and set(self._index.columns.names) <= set(
            keys.columns
        )
        names = (name for part in folders for name in folders[part])
        return bool(covers_index) and any(name in self.head.layouts for name in names)

    def _read_around(
        self, keys: DataFrame, folders: Mapping[str, Iterable[str]]
    ) -> DataFrame:
        """Like ``_read``, but prune files and pages that contain none of ``keys``."""
        change_sets = [(n, part) for part in folders for n in folders[part]]
        layouts = self.head.layouts
        indexed = {
            (n, part): KeyLayout(**layouts[n])
            for n, part in change_sets
            if n in layouts
        }
        unindexed = [
            f"{name}/part={part}" for name, part in change_sets if name not in layouts
        ]
        scans = [Scan(unindexed), *self._index.search(keys, indexed)]
        return union_by_name(
            self._scan(scan.folders).where(scan.condition) for scan in scans
        ).drop(SLICE)

    def _latest(
        self, rows: DataFrame, folders: Mapping[str, Mapping[str, int]]
    ) -> DataFrame:
        """Deduplicate rows from ``folders`` to the latest version per key and drop tombstones."""
        if any(len(names) > 1 for names in folders.values()):
            rows = last_per_key(rows, self.keys, ["_version"])
        return rows.where("NOT is_removed").drop("_version", "is_removed")

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, is_removed boolean, _version int, {SLICE} int"
        paths = [files.join(self.root, folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _record_path(self, version: int) -> str:
        return files.join(self.root, "commits", f"{version:08d}.json")

    def _read_record(self, version: int) -> Commit:
        return Commit(**files.read_json(self.spark, self._record_path(version)))
