"""Change detection for current-state tables and slowly changing dimensions (SCD).

Rows are compared by a stored content hash, so a merge needs only the key and a few metadata
columns of the target table. These functions compute changes but do not write them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, quoted
from starloom.operators.joins import lookup
from starloom.operators.selection import first_per_key

JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_content_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``content_hash``, a null-safe SHA-256 hash of ``columns``."""
    content_json = F.to_json(
        F.expr(f"struct({', '.join(map(quoted, sorted(columns)))})"),
        JSON_TIMESTAMP_OPTIONS,
    )
    return df.withColumn("content_hash", F.unhex(F.sha2(content_json, 256)))


def compare(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    target_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``change`` column that classifies each source row as inserted, updated or unchanged.

    Both sides must have unique, non-null ``keys`` and a ``content_hash``. The added ``stored``
    struct holds the hash and ``target_cols`` of the matching target row, and is null for a new key.
    """
    existing_df = target_df.select(
        *keys, F.struct("content_hash", *target_cols).alias("stored")
    )
    change_type_sql = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN stored.content_hash = content_hash THEN 'unchanged'
                     ELSE 'updated' END"""
    # Deduplication has already partitioned and sorted both sides, so a sort-merge join needs no
    # extra shuffle or sort.
    joined_df = source_df.join(existing_df.hint("merge"), list(keys), "left")
    return joined_df.withColumn("change", F.expr(change_type_sql))


def scd1_changes(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes (``is_removed``) that sync the target with the source."""
    upserts_df = (
        compare(source_df, target_df, keys)
        .where("change != 'unchanged'")
        .drop("stored", "change")
    )
    deletes_df = target_df.join(source_df, list(keys), "left_anti")
    return upserts_df.withColumn("is_removed", F.lit(False)).unionByName(
        deletes_df.withColumn("is_removed", F.lit(True))
    )


def scd2_changes(
    source_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    effective_date: date,
) -> DataFrame:
    """Return the SCD Type 2 versions that are inserted or expired on ``effective_date``.

    The result is unique on ``keys`` and ``version_no``. A key that is absent from ``source_df``
    keeps its current version.
    """
    new_versions_df = source_df.selectExpr(
        "*",
        "1 AS version_no",
        f"{literal(effective_date)} AS effective_date",
        "date(NULL) AS end_date",
        "true AS is_current",
    )
    non_key_cols = [name for name in new_versions_df.columns if name not in keys]
    target_cols = [name for name in non_key_cols if name != "content_hash"]
    compared_df = compare(
        new_versions_df, history_df.where("is_current"), keys, target_cols
    )
    new_version = F.struct(*non_key_cols).withField(
        "version_no", F.expr("ifnull(stored.version_no, 0) + 1")
    )
    expired_version = (
        F.struct(*(f"stored.{name}" for name in non_key_cols))
        .withField("end_date", F.lit(effective_date))
        .withField("is_current", F.lit(False))
    )
    return (
        compared_df.where("change != 'unchanged'")
        .select(*keys, F.inline(F.array(new_version, expired_version)))
        .where("version_no IS NOT NULL")
    )


def build_scd2_versions(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a numbered, dated SCD Type 2 version for each change in a key's ``content_hash``.

    ``daily_df`` has one row per key and ``effective_date``, so the size of each window partition
    is bounded by the number of days.
    """
    key_window = Window.partitionBy(*keys).orderBy("effective_date")
    is_unchanged = (
        F.lag("content_hash").over(key_window).eqNullSafe(F.col("content_hash"))
    )
    return (
        daily_df.withColumn("stays", is_unchanged)
        .where("NOT stays")
        .drop("stays")
        .withColumn("version_no", F.row_number().over(key_window))
        .withColumn("end_date", F.lead("effective_date").over(key_window))
        .withColumn("is_current", F.isnull("end_date"))
    )


def reconcile_scd2_versions(
    versions_df: DataFrame,
    source_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the upserts and deletes that sync some keys' history with their replayed versions.

    Each version takes its attributes from the earliest source or history row with the same hash.
    """
    content_keys = [*keys, "content_hash"]
    order = ["effective_date"] if "effective_date" in source_df.columns else keys
    attributes_df = first_per_key(
        history_df.select(*source_df.columns).union(source_df), content_keys, order
    )
    rebuilt_df = versions_df.join(
        attributes_df.drop("effective_date"), content_keys
    ).select(*history_df.columns)
    compare_cols = [*content_keys, "version_no", "effective_date", "end_date"]
    upserts_df = lookup(
        rebuilt_df, history_df.select(*compare_cols), compare_cols, "left_anti"
    )
    deletes_df = history_df.join(versions_df, [*keys, "version_no"], "left_anti")
    return upserts_df.withColumn("is_removed", F.lit(False)).unionByName(
        deletes_df.withColumn("is_removed", F.lit(True))
    )
