"""Builders for the keys, dimensions, facts and bridges of a star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from starloom.functions.expressions import Expression, literal, alias_columns, quoted
from starloom.functions.keys import (
    date_key,
    exact_key,
    is_valid_key,
    namespaced_key,
    time_key,
)
from starloom.functions.parsing import to_timestamp
from starloom.functions.text import fold, split_list
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_serial_id
from starloom.operators.selection import Order, first_per_key


@dataclass(frozen=True)
class ForeignKey:
    """A fact table's reference to ``key`` in ``dimension``, resolved using the join keys ``on``."""

    dimension: DataFrame
    key: str
    on: Sequence[str]


def _hashed_key(rows: DataFrame, columns: Sequence[str], prefix: str = "") -> Column:
    """Hash columns of any type: timestamps as ISO strings, others as trimmed, case-folded text."""

    def canonicalize(name: str) -> Column:
        text = f"string({quoted(name)})"
        if isinstance(rows.schema[name].dataType, TimestampType | TimestampNTZType):
            return F.expr(f"replace({text}, ' ', 'T')")
        return fold(text)

    return exact_key(*map(canonicalize, columns), prefix=prefix)


def add_surrogate_key(
    rows: DataFrame, name: str, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Add a 16-character hash key over ``columns``, ignoring case and surrounding whitespace."""
    return rows.withColumn(name, _hashed_key(rows, columns, prefix))


def add_namespaced_key(
    rows: DataFrame, name: str, namespace: str, columns: Sequence[str]
) -> DataFrame:
    """Add a 16-digit key over a namespace and the exact, non-null values of ``columns``."""
    return rows.withColumn(name, namespaced_key(namespace, *map(quoted, columns)))


def add_date_time_keys(
    rows: DataFrame, column: str, with_time: bool = False
) -> DataFrame:
    """Add ``date_key`` and optionally ``time_key`` from a date, timestamp or ISO string column."""
    is_string = isinstance(rows.schema[column].dataType, StringType)
    timestamp = to_timestamp(quoted(column)) if is_string else F.col(quoted(column))
    keys = {"date_key": date_key("_moment")}
    if with_time:
        keys["time_key"] = time_key("_moment")
    return rows.withColumn("_moment", timestamp).withColumns(keys).drop("_moment")


def audit_key_format(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``<key>_valid`` flag for each key column, indicating whether it is 16 hex digits."""
    return rows.withColumns({f"{key}_valid": is_valid_key(quoted(key)) for key in keys})


def with_audit_columns(rows: DataFrame, source: str, loaded_at: datetime) -> DataFrame:
    """Add audit columns for the load timestamp and source."""
    return rows.select(
        "*", *alias_columns(_loaded_at=literal(loaded_at), _source=literal(source))
    )


def first_occurrence_per_key(
    rows: DataFrame, keys: Sequence[str], position: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return each key with the ``position`` and ``attributes`` of its first row.

    Attributes rarely vary within a key, so a hash aggregation on both leaves few rows to sort.
    """
    variants = rows.groupBy(*keys, *attributes).agg(F.min(position).alias(position))
    return first_per_key(variants, keys, [position]) if attributes else variants


def build_serial_dimension(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    position: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build a dimension with a 1-based sequential id ``name``, in order of first appearance."""
    members = first_occurrence_per_key(rows, keys, position, attributes)
    return with_serial_id(members, name, position).drop(position)


def build_hashed_dimension(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    attributes: Sequence[str] = (),
    order_by: Order = (),
) -> DataFrame:
    """Build a dimension, keeping the first row by ``order_by`` for each surrogate key ``name``.

    Natural keys with the same hash are deduplicated into one member. Without ``order_by``, the
    variant that sorts first is kept. Attributes missing from ``rows`` are skipped.
    """
    columns = [
        *keys,
        *(attribute for attribute in attributes if attribute in rows.columns),
    ]
    keyed = add_surrogate_key(
        rows if order_by else rows.select(*columns).distinct(), name, keys
    )
    return first_per_key(keyed, [name], order_by or columns).select(name, *columns)


def build_fact(
    rows: DataFrame, foreign_keys: Sequence[ForeignKey], columns: Sequence[str]
) -> DataFrame:
    """Build a fact table of foreign keys and ``columns``. Unmatched rows get a null foreign key."""
    for foreign_key in foreign_keys:
        members = foreign_key.dimension.select(foreign_key.key, *foreign_key.on)
        rows = lookup(rows, members, foreign_key.on)
    return rows.select(*(foreign_key.key for foreign_key in foreign_keys), *columns)


def with_wide_columns(
    fact: DataFrame, source: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Join wide ``columns`` from ``source`` back onto a fact table and drop ``join_key``.

    Adding them after ids and keys are assigned shuffles them once instead of at every step.
    """
    return fact.join(source.select(join_key, *columns), join_key).drop(join_key)


def build_bridge(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the distinct combinations of surrogate keys, each hashed from its natural key."""
    surrogate_keys = (
        _hashed_key(rows, columns).alias(name) for name, columns in keys.items()
    )
    return rows.select(*surrogate_keys).distinct()


def with_attributes(fact: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left-join dimension attributes onto a fact table, using each keyword name as the join key.

    All fact rows are preserved, and the fact's column takes precedence on a name collision.
    """
    columns = list(fact.columns)
    for key, dimension in dimensions.items():
        attributes = [name for name in dimension.columns if name not in columns]
        fact = fact.join(dimension.select(key, *attributes), key, "left")
        columns += attributes
    return fact.selectExpr(*map(quoted, columns))


def explode_list(rows: DataFrame, text: Expression, item_column: str) -> DataFrame:
    """Explode a comma-separated list into its distinct items; ``is_primary`` marks the first."""
    exploded = rows.select(
        "*", F.posexplode(split_list(text)).alias("is_primary", item_column)
    )
    return exploded.withColumn("is_primary", F.expr("is_primary = 0"))
