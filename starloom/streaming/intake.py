"""Streaming ingestion of landed responses: usable ones are stored by feed, the rest quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import files
from starloom.functions.expressions import alias_columns
from starloom.sources.extracts import SCHEMAS
from starloom.sources.responses import with_outcome
from starloom.streaming.sinks import start


def start_intake(
    responses: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write each response to ``responses/area=<usable or quarantine>/feed=<feed>``.

    A single file sink writes both areas, so each batch commits atomically, without a shuffle.
    """
    classified = with_outcome(responses).withColumn(
        "area", F.expr("if(outcome = 'usable', 'usable', 'quarantine')")
    )
    writer = classified.writeStream.format("parquet").partitionBy("area", "feed")
    return start(
        writer.option("path", files.join(output, "responses")), output, interval
    )


def read_stored_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all ingested responses, including their ``outcome`` and ``area``."""
    reader = spark.read.schema(
        f"{SCHEMAS['api_responses']}, outcome string, area string"
    )
    # An empty partition value is read back as null. A feed is never null, so restore it to "".
    return reader.parquet(files.join(output, "responses")).fillna("", "feed")


def intake_summary(responses: DataFrame) -> DataFrame:
    """Count responses and payload characters per feed, day and outcome."""
    return responses.groupBy(
        "feed", *alias_columns(fetch_date="date(fetched_at)"), "outcome"
    ).agg(
        *alias_columns(
            responses="count(*)", payload_chars="coalesce(sum(length(payload)), 0)"
        )
    )
