"""Referential integrity checks for orphaned child keys and rows.

Child and parent rows are unioned and aggregated by key instead of joined, which avoids join skew
on keys with many children.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns, quoted
from starloom.operators.reshape import constant_table
from starloom.operators.selection import union_by_name, top_n_per_group
from starloom.quality.gates import QualityGate, evaluate_gates
from starloom.session import stage

THRESHOLD = 0.95
IS_ORPHAN = "key IS NOT NULL AND NOT has_parent"


@dataclass(frozen=True)
class Relationship:
    """A foreign key constraint: every ``key`` value in ``children`` must exist in ``parents``."""

    name: str
    children: DataFrame
    parents: DataFrame
    key: str


def star_relationships(tables: Mapping[str, DataFrame]) -> list[Relationship]:
    """Infer foreign keys by matching each fact column ``x_key`` to ``dim_x``, if it exists."""
    return [
        Relationship(f"{name}.{key}", fact_df, tables[dimension_name], key)
        for name, fact_df in tables.items()
        if name.startswith("fact_")
        for key in fact_df.columns
        if key.endswith("_key")
        and (dimension_name := f"dim_{key.removesuffix('_key')}") in tables
    ]


def score_relationships(relationships: Sequence[Relationship]) -> DataFrame:
    """Count keys, rows and orphans per relationship. Child rows with a null key count as orphans."""
    return _compute_scores(_count_children_per_key(relationships), relationships)


def audit_relationships(
    relationships: Sequence[Relationship], sample_size: int = 10
) -> DataFrame:
    """Like ``score_relationships``, plus the lowest ``sample_size`` orphan keys as ``sample_keys``."""
    key_counts_df = stage(_count_children_per_key(relationships))
    samples_df = (
        top_n_per_group(
            key_counts_df.where(IS_ORPHAN), ["relationship"], ["key"], sample_size
        )
        .groupBy("relationship")
        .agg(*alias_columns(sample_keys="sort_array(collect_list(key))"))
    )
    return (
        _compute_scores(key_counts_df, relationships)
        .join(samples_df, "relationship", "left")
        .withColumn("sample_keys", F.expr("ifnull(sample_keys, array())"))
    )


def check_referential_integrity(relationships: Sequence[Relationship]) -> DataFrame:
    """Evaluate the mean relationship score as a gate. Scores 1 if there are no child rows."""
    gate = QualityGate(
        "referential_integrity",
        "ifnull(avg(score), 1)",
        THRESHOLD,
        checked="sum(child_rows)",
        details={"orphan_rows": "sum(orphan_rows)"},
    )
    return evaluate_gates(score_relationships(relationships), [gate])


def _count_children_per_key(relationships: Sequence[Relationship]) -> DataFrame:
    keys_df = union_by_name(
        df.select(
            *alias_columns(
                relationship=literal(relationship.name),
                key=f"string({quoted(relationship.key)})",
                is_child=literal(is_child),
            )
        )
        for relationship in relationships
        for df, is_child in (
            (relationship.children, True),
            (relationship.parents, False),
        )
    )
    return keys_df.groupBy("relationship", "key").agg(
        *alias_columns(
            children="count_if(is_child)", has_parent="bool_or(NOT is_child)"
        )
    )


def _compute_scores(
    key_counts_df: DataFrame, relationships: Sequence[Relationship]
) -> DataFrame:
    totals_df = key_counts_df.groupBy("relationship").agg(
        *alias_columns(
            child_rows="sum(children)",
            child_keys="count_if(key IS NOT NULL AND children > 0)",
            parent_keys="count_if(key IS NOT NULL AND has_parent)",
            orphan_keys=f"count_if({IS_ORPHAN})",
            orphan_rows="sum(if(key IS NULL OR NOT has_parent, children, 0))",
        )
    )
    name_records = [
        {"relationship": relationship.name} for relationship in relationships
    ]
    return (
        constant_table(key_counts_df.sparkSession, name_records, "relationship string")
        .join(totals_df, "relationship", "left")
        .fillna(0)
        .withColumn("score", F.expr("1 - try_divide(orphan_rows, child_rows)"))
        .withColumn("passed", F.col("score") >= THRESHOLD)
    )
