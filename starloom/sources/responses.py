"""Readers for ingested HTTP responses.

A response is usable if its status is 200 and its entire payload is well-formed JSON, regardless of
size or nesting depth. An invalid payload never fails the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from starloom.functions.documents import with_parsed_json
from starloom.functions.expressions import literal, sql_in
from starloom.functions.text import strip_or_empty
from starloom.operators.selection import last_per_key

OUTCOMES = ("usable", "http_error", "empty", "malformed")
ENVELOPES = ("data", "results", "items", "records")
# Ingestion order of records: by response, then by position within its payload.
LANDING_ORDER = ("response_seq", "position")


@dataclass(frozen=True)
class Feed:
    """A response type, defined by its name in the ``feed`` column and its payload schema."""

    name: str
    schema: str

    def usable(self, responses_df: DataFrame) -> DataFrame:
        """Return the feed's usable responses with their typed ``body`` and ``fetch_date``."""
        return _parse_usable_responses(
            responses_df, self.name, body=DataType.fromDDL(self.schema)
        )

    def latest(self, responses_df: DataFrame) -> DataFrame:
        """Return the latest usable response for each request."""
        return last_per_key(
            self.usable(responses_df), ["request_key"], ["response_seq"]
        )

    def records(self, responses_df: DataFrame, array_sql: str) -> DataFrame:
        """Explode an array in ``body`` into ``record`` rows with a zero-based ``position``."""
        explode_sql = f"posexplode({array_sql}) AS (position, record)"
        return self.usable(responses_df).selectExpr(
            "* EXCEPT (payload, body)", explode_sql
        )


def unwrap_records(
    responses_df: DataFrame,
    feed: str,
    record_schema: str,
    envelopes: Iterable[str] = ENVELOPES,
) -> DataFrame:
    """Extract records like ``Feed.records``, for a feed whose response envelope varies.

    If the payload is an array, its elements are the records. Otherwise, the first field in
    ``envelopes`` that holds an array is used, even if empty. Failing that, an object payload is
    treated as a single record.
    """
    record_type, envelopes = DataType.fromDDL(record_schema), list(envelopes)
    envelope_type = _build_struct_type(
        **dict.fromkeys(envelopes, ArrayType(record_type))
    )
    candidate_arrays = [
        "listed",
        *(f"wrapped.{name}" for name in envelopes),
        r"if(payload RLIKE '^\\s*[{]', array(alone), NULL)",
    ]
    parsed_df = _parse_usable_responses(
        responses_df,
        feed,
        listed=ArrayType(record_type),
        wrapped=envelope_type,
        alone=record_type,
    )
    return parsed_df.selectExpr(
        "* EXCEPT (payload, listed, wrapped, alone)",
        f"posexplode(coalesce({', '.join(candidate_arrays)})) AS (position, record)",
    )


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome``: http_error, empty, malformed or usable."""
    payload_sql = "if(http_status = 200, payload, NULL)"
    parsed_df = with_parsed_json(
        responses_df, "outcome", payload_sql, _build_struct_type(value=BooleanType())
    )
    outcome = (
        F.when(F.expr("NOT http_status <=> 200"), "http_error")
        .when(F.isnotnull("outcome"), "usable")
        .when(strip_or_empty("payload") == "", "empty")
        .otherwise("malformed")
    )
    return parsed_df.withColumn("outcome", outcome)


def count_outcomes(responses_df: DataFrame, feeds: Iterable[str]) -> dict[str, int]:
    """Count the given feeds' responses by outcome, for the run log."""
    filtered_df = responses_df.where(sql_in("feed", feeds))
    observed_counts = dict(
        with_outcome(filtered_df).groupBy("outcome").count().collect()
    )
    counts = {outcome: observed_counts.get(outcome, 0) for outcome in OUTCOMES}
    return {**counts, "unusable": sum(observed_counts.values()) - counts["usable"]}


def _parse_usable_responses(
    responses_df: DataFrame, feed: str, **payload_schemas: DataType
) -> DataFrame:
    """Return a feed's usable responses, with one parsed column per payload schema."""
    successful_df = responses_df.where(f"feed = {literal(feed)} AND http_status = 200")
    # Unlike a filter, inline() drops unusable payloads without parsing them a second time.
    return with_parsed_json(
        successful_df, "document", "payload", _build_struct_type(**payload_schemas)
    ).selectExpr(
        "response_seq",
        "request_key",
        "fetched_at",
        "date(fetched_at) AS fetch_date",
        "payload",
        "inline(if(document IS NULL, NULL, array(document)))",
    )


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )
