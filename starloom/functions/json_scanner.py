"""Strict fallback parser for JSON strings that Spark's parser rejects. Runs on executors.

It streams tokens, so it has no limit on nesting depth, string length or number of digits, and it
materializes only the values in the schema. Type conversion matches ``documents.cast_variant``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    VariantType,
    VariantVal,
)
from pyspark.sql.pandas.types import to_arrow_type

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE = " \t\r\n"
CLOSING_BRACKETS = {"[": "]", "{": "}"}
NUMBER_START_CHARS = "-0123456789"
VALUE_START_CHARS = '[{"tfn' + NUMBER_START_CHARS
# Variant encoding: the string header, metadata with no field names, and Spark's size limit.
# PySpark's own encoder raises at one eighth of that limit.
VARIANT_TEXT = b"\x40"
NO_NAMES = b"\x01\x00\x00"
MAX_VARIANT_BYTES = 128 << 20
_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+( [\[\]{}:,] | true | false | null
    | "(?:[^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4})*+"
    | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? )""",
    re.VERBOSE,
)


class MalformedJson(ValueError):
    """Raised when the input is not exactly one well-formed JSON value."""


def scan_json(json_col: Column, schema: StructType) -> Column:
    """Parse a JSON column as each field type in ``schema``; null for null or malformed input."""
    result_type = to_arrow_type(schema)

    def parse_fields(document: str) -> dict[str, Any] | None:
        try:
            return {
                field.name: read_document(document, field.dataType) for field in schema
            }
        except MalformedJson:
            return None

    def scan_refused_json(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_fields(doc) if doc else None for doc in batch.to_pylist()],
            result_type,
        )

    return F.arrow_udf(scan_refused_json, schema)(json_col)


def read_document(text: str, data_type: DataType) -> Any:
    """Parse a complete JSON document as ``data_type``, or raise ``MalformedJson``."""
    token_iter = tokens(text)
    value = _read(next(token_iter), token_iter, data_type)
    next(token_iter, None)
    return value


def tokens(text: str) -> Iterator[str]:
    """Yield the bracket, key and scalar tokens of a JSON string while validating its syntax."""
    text = text.strip(WHITESPACE)
    # Fail fast: most malformed payloads are truncated, which is detectable without a full scan.
    if not text.endswith(CLOSING_BRACKETS.get(text[:1], "")):
        raise MalformedJson("The text is cut off.")
    position = 0
    bracket_stack = []
    allowed_chars = VALUE_START_CHARS
    expects_key = False
    while allowed_chars:
        match = _TOKEN_PATTERN.match(text, position)
        if not match or match[1][0] not in allowed_chars:
            break
        token, position = match[1], match.end()
        if token in CLOSING_BRACKETS:
            bracket_stack.append(CLOSING_BRACKETS[token])
            expects_key = token == "{"
            allowed_chars = ('"' if expects_key else VALUE_START_CHARS) + bracket_stack[
                -1
            ]
        elif token in ",:":
            expects_key = token == "," and bracket_stack[-1] == "}"
            allowed_chars = '"' if expects_key else VALUE_START_CHARS
            continue
        elif expects_key and token != "}":
            allowed_chars = ":"
        else:
            if token in "]}":
                bracket_stack.pop()
            allowed_chars = "," + bracket_stack[-1] if bracket_stack else ""
            expects_key = False
        yield token
    if allowed_chars or position < len(text):
        raise MalformedJson(f"Unexpected text at character {position}.")


def _read(token: str, token_iter: Iterator[str], data_type: DataType) -> Any:
    """Parse the value that starts with ``token``. Recursion depth is bounded by the schema."""
    match token[0], data_type:
        case "{", StructType():
            fields = _missing_value(data_type)
            for name in map(_decode_string, iter(token_iter.__next__, "}")):
                if name in fields:
                    fields[name] = _read(
                        next(token_iter), token_iter, data_type[name].dataType
                    )
                else:
                    _skip_value(next(token_iter), token_iter)
            return fields
        case "{", MapType():
            keys = map(_decode_string, iter(token_iter.__next__, "}"))
            return {
                key: _read(next(token_iter), token_iter, data_type.valueType)
                for key in keys
            }
        case "[", ArrayType(elementType=element_type):
            expects_object = isinstance(element_type, StructType)
            return [
                _read(
                    first_token,
                    token_iter,
                    (
                        NullType()
                        if expects_object and first_token != "{"
                        else element_type
                    ),
                )
                for first_token in iter(token_iter.__next__, "]")
            ]
        case '"', StringType():
            return _decode_string(token)
        case "t" | "f", BooleanType():
            return token == "true"
        case first_char, IntegralType() if first_char in NUMBER_START_CHARS:
            return _parse_integer(token, to_arrow_type(data_type).bit_width)
        case first_char, DoubleType() | FloatType() if first_char in NUMBER_START_CHARS:
            return float(token)
        case first_char, VariantType() if first_char not in CLOSING_BRACKETS:
            return _encode_variant(token)
    _skip_value(token, token_iter)
    return _missing_value(data_type)


def _skip_value(token: str, token_iter: Iterator[str]) -> None:
    depth = int(token in CLOSING_BRACKETS)
    while depth:
        first_char = next(token_iter)[0]
        depth += (first_char in "[{") - (first_char in "]}")


def _missing_value(data_type: DataType) -> Any:
    if isinstance(data_type, StructType):
        return {field.name: _missing_value(field.dataType) for field in data_type}
    return None


def _decode_string(token: str) -> str:
    """Decode a JSON string token. As in Spark, an unpaired surrogate becomes a question mark."""
    return (
        json.loads(token).encode(errors="replace").decode()
        if "\\" in token
        else token[1:-1]
    )


def _parse_integer(token: str, bit_width: int) -> int | None:
    magnitude = abs(float(token))
    limit = 1 << (bit_width - 1)
    if magnitude > 2 * limit:
        return None
    value = int(Decimal(token)) if magnitude else 0
    return value if -limit <= value < limit else None


def _encode_variant(token: str) -> dict[str, bytes] | None:
    """Encode a JSON scalar as a variant's ``value`` and ``metadata``. Numbers become doubles.

    A string that exceeds the variant size limit becomes null. Use ``StringType`` to read it.
    """
    if token[0] == '"':
        utf8_bytes = _decode_string(token).encode()
        value = VARIANT_TEXT + len(utf8_bytes).to_bytes(4, "little") + utf8_bytes
        return (
            {"value": value, "metadata": NO_NAMES}
            if len(value) <= MAX_VARIANT_BYTES
            else None
        )
    if token[0] in NUMBER_START_CHARS:
        token = json.dumps(float(token))
    variant = VariantVal.parseJson(token)
    return {"value": variant.value, "metadata": variant.metadata}
