"""DuckDB SQL builders for the reference queries in each domain's ``duckdb_sql`` module.

They share no code with the Spark jobs, so the tests compare two independent implementations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
HOUR_PATTERN = r"T([01]\d|2[0-3])"
US_STATES = """
    AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY
    NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC""".split()


def listed(values: Iterable[str]) -> str:
    """Format values as a list of string literals for an ``IN`` clause."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def trimmed(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def split_comma_list(expr: str) -> str:
    """Split a comma-separated string into trimmed, non-empty items."""
    items = f"list_transform(string_split({expr}, ','), lambda item: {trimmed('item')})"
    return f"list_filter({items}, lambda item: item <> '')"


def _cast_if_matches(
    expr: str, pattern: str, sql_type: str, value_expr: str | None = None
) -> str:
    cast_expr = f"try_cast({value_expr or expr} AS {sql_type})"
    return f"if(regexp_full_match({expr}, '{pattern}'), {cast_expr}, NULL)"


def number(expr: str) -> str:
    """Parse a string as a finite double, or return null if invalid."""
    return f"nullif(nullif({_cast_if_matches(trimmed(expr), NUMBER_PATTERN, 'double')}, 'inf'), '-inf')"


def integer(expr: str, sql_type: str = "bigint") -> str:
    """Parse a string as an integer, or return null if invalid."""
    return _cast_if_matches(trimmed(expr), INTEGER_PATTERN, sql_type)


def parse_date(expr: str) -> str:
    """Parse a yyyy-MM-dd string as a date, or return null if invalid."""
    return _cast_if_matches(expr, DATE_PATTERN, "date")


def parse_hour(expr: str) -> str:
    """Parse a yyyy-MM-ddTHH string as a timestamp, or return null if invalid."""
    return _cast_if_matches(
        expr, DATE_PATTERN + HOUR_PATTERN, "timestamp", f"{expr} || ':00:00'"
    )


def parse_timestamp_date(expr: str) -> str:
    """Extract the date from a yyyy-MM-ddTHH:mmZ string, or return null if invalid."""
    return _cast_if_matches(
        expr, DATE_PATTERN + HOUR_PATTERN + ":[0-5][0-9]Z", "date", f"left({expr}, 10)"
    )


def fiscal_year_of(date_expr: str) -> str:
    """Return the fiscal year of a date. October to December belong to the following year."""
    return f"(year({date_expr}) + (month({date_expr}) >= 10)::int)::int"


def date_key(date_expr: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"strftime({date_expr}, '%Y%m%d')::int"


def rounded(expr: str, scale: int = 0) -> str:
    """Round a double half away from zero, compensating for floating-point representation error."""
    return f"round(({expr}) * (1 + 1e-13), {scale})"


def hash_key(*parts: str) -> str:
    """Return the first 16 hex digits of the MD5 hash of the pipe-delimited, non-null parts."""
    return f"left(md5(concat_ws('|', {', '.join(parts)})), 16)"


def normalized_hash_key(*parts: str) -> str:
    """Apply ``hash_key`` to trimmed, lowercased parts, replacing nulls with a sentinel."""
    return hash_key(
        *(f"coalesce(lower({trimmed(part)}), '__NULL__')" for part in parts)
    )


def first_match(expr: str, patterns: Mapping[str, str], default: str) -> str:
    """Return the first label whose regex matches within the lowercased string, or ``default``."""
    cases = (
        f"WHEN regexp_matches(lower({expr}), '{pattern}') THEN '{label}'"
        for label, pattern in patterns.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{default}' END"


def usable(*feeds: str) -> str:
    """Build a subquery of the feeds' HTTP 200 responses with valid JSON, exposed as ``doc``."""
    return f"""(
  SELECT response_seq, feed, request_key, fetched_at::date AS day,
         if(json_valid(payload), payload, NULL)::json AS doc
  FROM api_responses
  WHERE feed IN {listed(feeds)} AND http_status = 200 AND json_valid(payload))"""


def latest(feed: str) -> str:
    """Build a subquery of the latest valid response for each request key."""
    return f"""(FROM {usable(feed)}
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY response_seq DESC) = 1)"""


def _member_of_type(json_expr: str, path: str, *json_types: str) -> str:
    json_args = f"{json_expr}, '${path}'"
    return f"if(json_type({json_args}) IN {listed(json_types)}, json_extract_string({json_args}), NULL)"


def json_text(json_expr: str, path: str = "") -> str:
    """Extract a JSON string, or return null for any other type."""
    return _member_of_type(json_expr, path, "VARCHAR")


def json_number(json_expr: str, path: str = "") -> str:
    """Extract a JSON number as a double, or return null for any other type."""
    return _member_of_type(json_expr, path, "BIGINT", "UBIGINT", "DOUBLE") + "::double"


def json_integer(json_expr: str, path: str = "", sql_type: str = "bigint") -> str:
    """Extract a JSON number truncated to an integer, or return null for any other type."""
    return f"try_cast(trunc({json_number(json_expr, path)}) AS {sql_type})"


def json_is_true(json_expr: str, path: str) -> str:
    """Check whether the JSON value at ``path`` is the boolean true."""
    return f"coalesce(json_extract({json_expr}, '${path}')::varchar = 'true', false)"


def json_list(json_expr: str, path: str = "") -> str:
    """Extract the elements of a JSON array, or return an empty list for any other type."""
    return f"coalesce(json_extract({json_expr}, '${path}[*]'), [])"


def json_items(json_expr: str, path: str, alias: str) -> str:
    """Unnest a JSON array into a lateral table of ``<alias>`` and a 1-based ``<alias>_no``."""
    return f"unnest({json_list(json_expr, path)}) WITH ORDINALITY AS {alias}_list({alias}, {alias}_no)"
