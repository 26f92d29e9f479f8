"""Trimming, list splitting and classification of text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.expressions import Expression, as_column, literal

# Every character with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    " \t\n\v\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Expression) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def strip_or_empty(text: Expression) -> Column:
    """Trim whitespace and replace null with an empty string."""
    return F.ifnull(strip(text), F.lit(""))


def strip_or_null(text: Expression) -> Column:
    """Trim whitespace and replace blank strings with null."""
    return F.nullif(strip(text), F.lit(""))


def fold(text: Expression) -> Column:
    """Normalize text for comparison by trimming and lowercasing it."""
    return F.lower(strip(text))


def split_list(text: Expression) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-blank items, preserving order."""
    items = F.transform(F.split(F.ifnull(as_column(text), F.lit("")), ","), strip)
    return F.array_distinct(F.array_remove(items, ""))


def extract_initials(text: Expression, max_words: int) -> Column:
    """Return the uppercase initials of the first ``max_words`` words."""
    words = F.slice(F.split(strip(text), f"[{WHITE_SPACE}]+"), 1, max_words)
    return F.upper(
        F.array_join(F.transform(words, lambda word: F.substring(word, 1, 1)), "")
    )


def contains_any(text: Expression, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is a case-insensitive substring of the text. False for null."""
    pattern = "|".join(re.escape(keyword.lower()) for keyword in keywords)
    if not pattern:
        return F.lit(False)
    return F.ifnull(F.rlike(F.lower(as_column(text)), F.lit(pattern)), F.lit(False))


def classify_by_keywords(
    text: Expression, rules: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the first label in ``rules`` with a matching keyword, or ``default`` if none match."""
    matches = (
        F.when(contains_any(text, keywords), label) for label, keywords in rules.items()
    )
    return F.coalesce(*matches, F.lit(default))


def decode(
    code: Expression, labels: Mapping, default: Column | str | None = None
) -> Column:
    """Map a code to its label, falling back to ``default`` for unknown and null codes."""
    label = F.try_element_at(F.expr(literal(labels)), as_column(code))
    return label if default is None else F.ifnull(label, F.lit(default))


def invert_mapping(codes_by_label: Mapping[str, Iterable[str]]) -> dict[str, str]:
    """Invert a label-to-codes mapping into the code-to-label lookup that ``decode`` expects."""
    return {code: label for label, codes in codes_by_label.items() for code in codes}
