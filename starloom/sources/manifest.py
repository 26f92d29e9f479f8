"""Manifests that record and verify a stored table's schema, row count and content checksum."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation

from starloom import files
from starloom.functions.expressions import literal, alias_columns, quoted
from starloom.operators.profile import content_checksum, profile_columns
from starloom.sources.store import TableStore


def manifest_name(table_name: str) -> str:
    """Return the name of a table's manifest document."""
    return f"{table_name}_manifest"


def write_with_manifest(
    store: TableStore,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    with_statistics: bool = True,
) -> None:
    """Write a compressed Parquet table and a manifest of its schema, row count and checksum.

    The checksum is computed during the write. Column statistics require an extra read.
    """
    observation = Observation()
    observed_df = df.observe(observation, content_checksum(df.schema).alias("checksum"))
    row_count = store.write(name, observed_df, partition_by=partition_by)
    manifest = {
        "name": name,
        "row_count": row_count,
        "column_count": len(df.columns),
        "columns": dict(df.dtypes),
        "partition_by": list(partition_by),
        "checksum": observation.get["checksum"],
    }
    if with_statistics:
        manifest["statistics"] = [
            row.asDict() for row in profile_columns(store[name]).collect()
        ]
    store.write_document(manifest_name(name), manifest)


def verify_table(
    store: TableStore, name: str, source_table: str | None = None
) -> DataFrame:
    """Verify a stored table's schema, row count and checksum against its manifest.

    To verify a copy, pass the ``source_table`` whose manifest it should match. Returns a single
    row. If there is no manifest, ``verified`` is false and no error is raised.
    """
    manifest = store.read_document(manifest_name(source_table or name))
    df = _read_as_stored(store, name, manifest)
    verified_sql = "false"
    if manifest and dict(df.dtypes) == manifest["columns"]:
        expected_checksum = literal(manifest["checksum"])
        verified_sql = f"row_count = {literal(manifest['row_count'])} AND checksum = {expected_checksum}"
    metrics_df = df.agg(
        *alias_columns(row_count="count(*)", checksum=content_checksum(df.schema))
    )
    return metrics_df.selectExpr(
        f"{verified_sql} AS verified",
        "row_count",
        f"{len(df.columns)} AS column_count",
        "checksum",
    )


def _read_as_stored(
    store: TableStore, name: str, manifest: Mapping[str, Any] | None
) -> DataFrame:
    """Read a table with its file schema, using the manifest for types not stored in any file."""
    folder = store.folder(name)

    def read_with_types(column_types: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(
            f"{quoted(column)} {sql_type}" for column, sql_type in column_types.items()
        )
        return store.spark.read.schema(schema).parquet(folder)

    if manifest is None:
        return store[name] if name in store else store.spark.read.parquet(folder)
    manifest_types = manifest["columns"]
    if not files.list_names(store.spark, folder):
        return read_with_types(manifest_types)
    file_types = dict(store.spark.read.parquet(folder).dtypes)
    return read_with_types(
        file_types
        | {column: manifest_types[column] for column in manifest["partition_by"]}
    )
