"""Hash, date and time keys. Each key is derived from its own row, so no lookup is needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.expressions import Expression, as_column
from starloom.functions.text import fold

KEY_LENGTH = 16
NULL_MARKER = "__NULL__"


def record_hash(
    *cols: Expression, separator: str = "", length: int = KEY_LENGTH
) -> Column:
    """Return the first ``length`` hex digits of the MD5 of the concatenated non-null values."""
    return F.substring(F.md5(F.concat_ws(separator, *map(as_column, cols))), 1, length)


def namespaced_key(namespace: str, *cols: Expression) -> Column:
    """Hash a namespace and the raw column values. Nulls and their separators are skipped."""
    return record_hash(F.lit(namespace), *cols, separator="|")


def surrogate_key(*cols: Expression, prefix: str = "") -> Column:
    """Hash the columns, ignoring case and padding but distinguishing null from an empty string.

    The hash is truncated to make room for ``prefix``, so every key has the same length.
    """
    return exact_key(*map(fold, cols), prefix=prefix)


def exact_key(*cols: Column, prefix: str = "") -> Column:
    """Like ``surrogate_key``, for strings that are already normalized."""
    if len(prefix) >= KEY_LENGTH:
        raise ValueError(f"A key prefix must be shorter than {KEY_LENGTH} characters.")
    null_safe_cols = (F.ifnull(col, F.lit(NULL_MARKER)) for col in cols)
    digest = record_hash(
        *null_safe_cols, separator="|", length=KEY_LENGTH - len(prefix)
    )
    return F.concat(F.lit(prefix), digest) if prefix else digest


def is_valid_key(key: Expression) -> Column:
    """Return whether a key is exactly 16 hex digits; false for null."""
    pattern = rf"\A[0-9a-fA-F]{{{KEY_LENGTH}}}\z"
    return F.ifnull(F.rlike(as_column(key), F.lit(pattern)), F.lit(False))


def date_key(date_col: str) -> Column:
    """Return a date or timestamp as the integer ``yyyyMMdd``."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def time_key(timestamp_col: str) -> Column:
    """Return a timestamp's time of day as the integer ``HHmmss``."""
    return F.expr(
        f"hour({timestamp_col}) * 10000 + minute({timestamp_col}) * 100 + second({timestamp_col})"
    )
