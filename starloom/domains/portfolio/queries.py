"""Predefined cross-domain queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.crypto.quotes import get_latest_quotes
from starloom.domains.media.dump import build_catalog
from starloom.domains.portfolio import history, views
from starloom.domains.portfolio.scorecard import build_scorecard
from starloom.domains.portfolio.verticals import run_verticals
from starloom.domains.sports.games import get_final_games
from starloom.session import scratch_path
from starloom.sources.extracts import read_extract


def all_verticals_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four daily snapshot jobs and return the status and metrics of each."""
    runs = run_verticals(spark, data_dir, scratch_path(spark, "verticals"))
    return runs.selectExpr(
        "job AS vertical",
        "status AS run_status",
        "entities",
        "fact_rows",
        "job_id",
        "duration_seconds",
    )


def snapshot_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three star schemas incrementally and return all stored dimension versions.

    The first batch appends all but the latest day, and the second appends the latest day.
    """
    output = scratch_path(spark, "history")
    inputs = [
        read_extract(spark, data_dir, name)
        for name in ("coin_markets", "api_responses")
    ]
    history.append_stars(*inputs, output, finished_days_only=True)
    history.append_stars(*inputs, output)
    return history.read_dimension_versions(spark, output)


def warehouse_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight star schemas, register their views for ``spark.sql`` and list the views."""
    output = scratch_path(spark, "warehouses")
    views.write_all_stars(spark, data_dir, output)
    return views.describe_views(spark, views.register_all_views(spark, output))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine KPIs across the sports, media and crypto domains."""
    return build_scorecard(
        get_final_games(read_extract(spark, data_dir, "match_results")),
        build_catalog(read_extract(spark, data_dir, "title_dump")),
        get_latest_quotes(read_extract(spark, data_dir, "coin_markets")),
    )
