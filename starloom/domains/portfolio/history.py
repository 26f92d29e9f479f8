"""Daily incremental loads and SCD Type 2 history for the coin, standings and title star schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.domains.crypto.snapshots import COIN_SNAPSHOT
from starloom.domains.media.popularity import MEDIA_TYPE_BY_LIST, MEDIA_SNAPSHOT
from starloom.domains.sports.standings import BETTING_SNAPSHOT, STANDINGS, TEAMS
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.operators.selection import union_by_name
from starloom.plans.snapshot import SnapshotJob, open_star
from starloom.session import run_concurrently
from starloom.sources.changelog import ChangeLogTable


class TrackedDimension(NamedTuple):
    """A versioned dimension's job, its SQL report expressions, and whether facts reference it."""

    job: SnapshotJob
    member_id: str
    member_name: str
    detail: str
    has_facts: bool = True


DIMENSIONS = {
    "coin": TrackedDimension(COIN_SNAPSHOT, "coin_id", "coin_name", "symbol"),
    "team": TrackedDimension(
        BETTING_SNAPSHOT, "team_id || '|' || league", "team_name", "abbreviation"
    ),
    "venue": TrackedDimension(
        BETTING_SNAPSHOT, "venue_id", "venue_name", "''", has_facts=False
    ),
    "title": TrackedDimension(
        MEDIA_SNAPSHOT, "string(title_id)", "title", "media_type"
    ),
}


def append_stars(
    markets: DataFrame,
    responses: DataFrame,
    output: str,
    finished_days_only: bool = False,
) -> None:
    """Concurrently append new and late-arriving days to the coin, standings and title star schemas.

    ``finished_days_only`` excludes each source's latest day, which may still be incomplete.
    """

    def append_snapshot(
        job: SnapshotJob, daily_input: DataFrame, *other_inputs: DataFrame
    ) -> None:
        if finished_days_only:
            landing_date = F.to_date(job.landing.moment)
            daily_input = daily_input.where(
                landing_date < daily_input.select(F.max(landing_date)).first()[0]
            )
        job.append(daily_input, *other_inputs, output=files.join(output, job.name))

    def filter_feeds(*names: str) -> DataFrame:
        return responses.where(sql_in("feed", names))

    append_tasks = [
        partial(append_snapshot, COIN_SNAPSHOT, markets, responses),
        partial(
            append_snapshot, BETTING_SNAPSHOT, filter_feeds(TEAMS.name, STANDINGS.name)
        ),
        partial(append_snapshot, MEDIA_SNAPSHOT, filter_feeds(*MEDIA_TYPE_BY_LIST)),
    ]
    run_concurrently(markets.sparkSession, append_tasks)


def read_dimension_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return every version of each coin, team, venue and title, with its fact row count."""
    reports = [
        _versions(name, tables)
        for name, dimension in DIMENSIONS.items()
        if (tables := open_star(spark, files.join(base_dir, dimension.job.name)))
    ]
    schema = """dimension string, member_id string, version_no int, effective_date date,
        end_date date, is_current boolean, member_name string, detail string, fact_rows bigint"""
    return union_by_name(reports or [spark.createDataFrame([], schema)])


def _versions(name: str, tables: Mapping[str, ChangeLogTable]) -> DataFrame:
    job, member_id, member_name, detail, has_facts = DIMENSIONS[name]
    history = job.histories[f"dim_{name}"]
    versions = tables[f"dim_{name}"].current()
    if has_facts:
        version_key = [*history.member, "version_no"]
        facts = history.with_version(tables[job.fact].current(), versions)
        versions = versions.join(
            facts.groupBy(*version_key).count(), version_key, "left"
        )
    return versions.select(
        *alias_columns(dimension=literal(name), member_id=member_id),
        "version_no",
        "effective_date",
        "end_date",
        "is_current",
        *alias_columns(member_name=member_name, detail=detail),
        *alias_columns(fact_rows="zeroifnull(count)" if has_facts else "0L"),
    )
