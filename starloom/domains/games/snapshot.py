"""The daily gaming snapshot job: loads the ownership feed into a star schema with tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.games.feeds import OWNERSHIP, parse_ownership_records
from starloom.domains.games.listings import parse_owner_range, with_review_score
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import date_key, surrogate_key
from starloom.operators.dimensional import (
    build_bridge,
    explode_list,
    build_hashed_dimension,
)
from starloom.operators.selection import first_per_key
from starloom.plans.runs import JobRun
from starloom.plans.snapshot import SnapshotJob
from starloom.session import stage
from starloom.sources.store import TableStore


def build_tag_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Build the tag dimension and the game-to-tag bridge. Tags are case-insensitive."""
    game_tags = explode_list(records, "array_join(tags, ',')", "tag_name")
    return {
        "dim_tag": build_hashed_dimension(game_tags, "tag_key", ["tag_name"]),
        "bridge_game_tag": build_bridge(
            game_tags, {"game_key": ["app_id"], "tag_key": ["tag_name"]}
        ),
    }


def load_tags(responses: DataFrame, output: str) -> TableStore:
    """Write only the tag dimension and its bridge table."""
    with JobRun(responses.sparkSession, "game_tags", output) as run:
        records = stage(parse_ownership_records(responses).select("app_id", "tags"))
        run.store.write_all(build_tag_tables(records))
    return run.store


def deduplicate_daily_metrics(records: DataFrame) -> DataFrame:
    """Return one row per app and day, preferring the ``all`` request, then the earliest response."""
    priority_order = [F.expr("request_key != 'all'"), "response_seq"]
    deduplicated = first_per_key(records, ["app_id", "fetch_date"], priority_order)
    return with_review_score(
        parse_owner_range(deduplicated, "owners_text", allow_single=False)
    ).select(
        "app_id",
        *alias_columns(
            date_key=date_key("fetch_date"),
            game_key=surrogate_key("app_id"),
            owners_min="owners_low",
            owners_max="owners_high",
        ),
        "owners_estimate",
        "ccu",
        "total_reviews",
        *alias_columns(review_score="review_score_pct"),
    )


def ownership_star(responses: DataFrame) -> dict[str, DataFrame]:
    """Build the game and tag dimensions, their bridge table and the daily fact table."""
    records = stage(parse_ownership_records(responses))
    first_seen_order = ["response_seq", "app_id"]
    games = build_hashed_dimension(
        records, "game_key", ["app_id"], ["game_name"], first_seen_order
    )
    return {
        "dim_game": games.fillna("Unknown", "game_name"),
        **build_tag_tables(records),
        "fact_game_metrics": deduplicate_daily_metrics(records),
    }


GAMING_SNAPSHOT = SnapshotJob(
    name="gaming",
    source=OWNERSHIP.name,
    inputs=("api_responses",),
    build_star=ownership_star,
    fact="fact_game_metrics",
    entity=("app_id",),
)
