"""Predefined queries over the film database dump and ingested title lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.media import analytics, dump
from starloom.domains.media.popularity import (
    MEDIA_SNAPSHOT,
    TITLE_KEY,
    get_daily_titles,
    discover_titles,
)
from starloom.domains.media.warehouse import WAREHOUSE, denormalize_titles
from starloom.plans.snapshot import AUDIT_COLUMNS
from starloom.quality.integrity import Relationship, audit_relationships
from starloom.session import scratch_path, stage
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "title_dump")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.build_catalog(_read_dump_lines(spark, data_dir))


def _stage_ratings(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Stage the rated titles so queries that reuse them parse and join the dump only once."""
    rated_titles = _read_catalog(spark, data_dir).where(analytics.IS_RATED)
    return stage(rated_titles.select(*attributes, "average_rating", "num_votes"))


def media_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film warehouse and return each title with its rating, genres and credits."""
    output = scratch_path(spark, "media")
    tables = WAREHOUSE.load(_read_dump_lines(spark, data_dir), output=output)
    return denormalize_titles(tables).select(
        "tconst",
        "title_key",
        "title_type",
        "primary_title",
        "start_year",
        "runtime_minutes",
        "is_adult",
        "average_rating",
        "num_votes",
        "weighted_rating",
        "genre_count",
        "primary_genre",
        "credit_count",
        "lead_count",
    )


def title_popularity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily media snapshot and return its fact table with popularity ranks."""
    responses = read_extract(spark, data_dir, "api_responses")
    tables = MEDIA_SNAPSHOT.run(responses, output=scratch_path(spark, "popularity"))
    return tables[MEDIA_SNAPSHOT.fact].drop(*AUDIT_COLUMNS)


def title_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listed movies and TV shows rated 7 or higher with at least 100 votes by popularity."""
    return discover_titles(
        get_daily_titles(read_extract(spark, data_dir, "api_responses"), TITLE_KEY)
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dump's ratings and credits for orphaned title and person foreign keys."""
    lines = _read_dump_lines(spark, data_dir)
    tables = {layout: dump.parse_lines(lines, layout) for layout in dump.LAYOUTS}
    return audit_relationships(
        [
            Relationship(
                "ratings_title", tables["ratings"], tables["titles"], "tconst"
            ),
            Relationship(
                "principals_title", tables["principals"], tables["titles"], "tconst"
            ),
            Relationship(
                "principals_person", tables["principals"], tables["names"], "nconst"
            ),
        ]
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 250 movies by vote-weighted rating."""
    return analytics.top_rated_movies(_read_catalog(spark, data_dir))


def empirical_bayes_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating with empirical Bayes shrinkage toward the catalog mean."""
    return analytics.compute_empirical_bayes_ratings(
        _stage_ratings(spark, data_dir, "tconst")
    )


def title_genre_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count, mean rating and votes per genre."""
    return analytics.genre_analysis(_read_catalog(spark, data_dir))


def title_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and votes by title type, decade, recent year and rating band."""
    rated_titles = _stage_ratings(spark, data_dir, "title_type", "start_year")
    return analytics.rating_trends(rated_titles, EXTRACTS_AS_OF.year)


def talent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most prolific actors and directors, and the highest-rated actors."""
    lines = _read_dump_lines(spark, data_dir)
    return analytics.talent_leaders(
        dump.build_catalog(lines), dump.credits(lines), dump.parse_people(lines)
    )
