"""An append-only table of whole partitions, with a digest tree to detect changed partitions.

A checksum is the sum of the row hashes, so a node's checksum is the sum of its children's. A new
partition can therefore be added to the tree without reading any other, and the root checksum equals
the ``content_checksum`` of the whole table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.functions.expressions import alias_columns, sql_in, quoted
from starloom.operators.profile import content_checksum
from starloom.operators.reshape import constant_table

# Partition column values as strings, ordered from the outermost directory to the innermost.
Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class DigestTree:
    """A directory's row count and checksum, with child digests keyed by partition value."""

    row_count: int = 0
    checksum: str = "0" * 16
    children: Mapping[str | None, DigestTree] = field(default_factory=dict)

    @classmethod
    def over(cls, leaves: Mapping[Partition, DigestTree]) -> DigestTree:
        """Build a tree from per-partition digests."""
        if () in leaves:
            return leaves[()]
        leaves_by_value = defaultdict(dict)
        for (value, *rest), leaf in leaves.items():
            leaves_by_value[value][tuple(rest)] = leaf
        children = {
            value: cls.over(leaves_by_value[value])
            for value in sorted(leaves_by_value, key=str)
        }
        checksum = sum(int(child.checksum, 16) for child in children.values()) % 2**64
        return cls(
            sum(c.row_count for c in children.values()), f"{checksum:016x}", children
        )

    def leaves(self) -> dict[Partition, DigestTree]:
        """Return the digest of every partition."""
        return {
            (value, *rest): leaf
            for value, child in self.children.items()
            for rest, leaf in (child.leaves() or {(): child}).items()
        }

    def differences(self, other: DigestTree) -> Iterator[Partition]:
        """Yield the partitions that differ between two trees, skipping matching subtrees."""
        for value in {**self.children, **other.children}:
            left, right = (
                tree.children.get(value, DigestTree()) for tree in (self, other)
            )
            if (left.row_count, left.checksum) != (right.row_count, right.checksum):
                child_diffs = (
                    left.differences(right) if left.children or right.children else [()]
                )
                yield from ((value, *rest) for rest in child_diffs)

    def as_json(self) -> dict:
        """Serialize the tree, storing children as lists because partition values may be null."""
        children = [
            {"value": value, **child.as_json()}
            for value, child in self.children.items()
        ]
        return {
            "row_count": self.row_count,
            "checksum": self.checksum,
            "partitions": children,
        }

    @classmethod
    def from_json(cls, node: Mapping) -> DigestTree:
        """Deserialize a tree from the output of ``as_json``."""
        children = {
            child["value"]: cls.from_json(child) for child in node["partitions"]
        }
        return cls(node["row_count"], node["checksum"], children)


@dataclass(frozen=True)
class PartitionManifest:
    """A snapshot of a table's column types, partition columns and digests."""

    columns: Mapping[str, str]
    partition_by: Sequence[str]
    tree: DigestTree = DigestTree()

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read a directory with this manifest's schema. A missing directory yields no rows."""
        schema = ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )
        if not files.exists(spark, folder):
            return constant_table(spark, [], schema)
        return (
            spark.read.schema(schema)
            .parquet(str(folder))
            .select(*map(quoted, self.columns))
        )

    def digests(self, df: DataFrame) -> DataFrame:
        """Return the ``partition``, ``row_count`` and ``checksum`` of each partition in ``df``."""
        grouped = df.groupBy(F.expr(self._partition).alias("partition"))
        return grouped.agg(
            *alias_columns(row_count="count(*)", checksum=content_checksum(df.schema))
        )

    def within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter to the given partitions. For a stored table, all other partitions are pruned."""
        return df.where(sql_in(self._partition, partitions))

    def verify(self, spark: SparkSession, folder: str) -> DataFrame:
        """Compare a directory with this manifest, returning one row per partition in either.

        ``status`` is intact, changed, missing (from the directory) or unlisted (in the manifest).
        ``found_rows`` and ``checksum`` are recomputed; ``expected_rows`` comes from the manifest.
        """
        expected_digests = (
            {
                "partition": partition,
                "expected_rows": leaf.row_count,
                "expected": leaf.checksum,
            }
            for partition, leaf in self.tree.leaves().items()
        )
        schema = "partition array<string>, expected_rows bigint, expected string"
        status_sql = """CASE WHEN expected IS NULL THEN 'unlisted' WHEN checksum IS NULL THEN 'missing'
            WHEN checksum = expected AND row_count = expected_rows THEN 'intact'
            ELSE 'changed' END"""
        partition_exprs = {
            name: f"CAST(partition[{level}] AS {self.columns[name]})"
            for level, name in enumerate(self.partition_by)
        }
        actual_df = self.digests(self.read(spark, folder))
        return actual_df.join(
            constant_table(spark, expected_digests, schema), "partition", "full"
        ).select(
            *alias_columns(**partition_exprs),
            *alias_columns(
                status=status_sql, expected_rows="expected_rows", found_rows="row_count"
            ),
            "checksum",
        )

    @property
    def _partition(self) -> str:
        return f"array({', '.join(f'string({quoted(name)})' for name in self.partition_by)})"


class PartitionedTable:
    """A partitioned Parquet table under ``<root>/data``, with a versioned manifest per append.

    Manifests are immutable, so the table can be verified against any earlier version. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = files.join(root, "data")
        self._manifests = files.join(root, "manifests")

    @property
    def version(self) -> int:
        """The latest manifest version, or 0 if none has been written."""
        return len(files.list_names(self.spark, self._manifests))

    def manifest(self, version: int | None = None) -> PartitionManifest:
        """Read the manifest for ``version``, defaulting to the latest."""
        document = files.read_json(
            self.spark, self._manifest_path(version or self.version)
        )
        tree = DigestTree.from_json(document)
        return PartitionManifest(document["columns"], document["partition_by"], tree)

    def verify(self, version: int | None = None) -> DataFrame:
        """Report which partitions were changed, removed or added since a manifest was written."""
        return self.manifest(version).verify(self.spark, self.folder)

    def append(self, df: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
        """Write the new partitions in ``df``, record them in a manifest and return them.

        Existing partitions are left unchanged, so an interrupted append is safe to retry. Raises
        ``ValueError`` if an existing partition differs from the incoming rows, or if the columns do
        not match the table's. Empty strings in partition columns become null, because partition
        paths cannot distinguish the two. ``df`` is read twice.
        """
        incoming_manifest = PartitionManifest(dict(df.dtypes), list(partition_by))
        version = self.version
        current_manifest = self.manifest(version) if version else incoming_manifest
        if (current_manifest.columns, current_manifest.partition_by) != (
            incoming_manifest.columns,
            incoming_manifest.partition_by,
        ):
            raise ValueError(f"{self.folder} has other columns or partitions.")
        string_columns = (
            name for name in partition_by if incoming_manifest.columns[name] == "string"
        )
        df = df.withColumns(
            {name: F.nullif(df[name], F.lit("")) for name in string_columns}
        )

        def collect_digests(source_df: DataFrame) -> dict[Partition, DigestTree]:
            digest_rows = incoming_manifest.digests(source_df).collect()
            return {
                tuple(partition): DigestTree(*digest)
                for partition, *digest in digest_rows
            }

        committed = current_manifest.tree.leaves()
        incoming = collect_digests(df)
        new_partitions = sorted(incoming.keys() - committed.keys(), key=str)
        existing = committed | collect_digests(
            incoming_manifest.within(
                incoming_manifest.read(self.spark, self.folder), new_partitions
            )
        )
        if conflicts := [
            key for key in incoming if existing.get(key, incoming[key]) != incoming[key]
        ]:
            raise ValueError(f"The partitions {conflicts} are stored with other rows.")
        if unwritten := incoming.keys() - existing.keys():
            incoming_manifest.within(df, unwritten).write.parquet(
                self.folder, "append", partition_by
            )
        if new_partitions or not version:
            layout = {
                "columns": incoming_manifest.columns,
                "partition_by": incoming_manifest.partition_by,
            }
            document = layout | DigestTree.over(committed | incoming).as_json()
            files.publish_json(self.spark, self._manifest_path(version + 1), document)
        return new_partitions

    def _manifest_path(self, version: int) -> str:
        return files.join(self._manifests, f"{version:08d}.json")
