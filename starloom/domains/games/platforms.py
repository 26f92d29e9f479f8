"""The game-to-platform bridge table, built from raw store details."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.games.feeds import parse_game_details
from starloom.domains.games.warehouse import (
    GAME_ATTRIBUTES,
    build_game_dimension,
    build_platform_dimension,
)
from starloom.functions.expressions import literal, alias_columns
from starloom.functions.keys import namespaced_key
from starloom.operators.reshape import unpivot_records
from starloom.operators.selection import priority_union
from starloom.plans.runs import JobRun
from starloom.quality.integrity import Relationship, score_relationships
from starloom.session import stage
from starloom.sources.store import TableStore

BRIDGE_TABLE = "bridge_game_platform"
# Maps each platform reported in the store details to its support flag column.
PLATFORM_FLAGS = {"WIN": "on_windows", "MAC": "on_mac", "LNX": "on_linux"}


def build_platform_bridge(details: DataFrame) -> DataFrame:
    """Build the bridge table with one row per app and platform and an ``is_supported`` flag."""
    flags = (
        {"code": literal(code), "is_supported": column}
        for code, column in PLATFORM_FLAGS.items()
    )
    keys = alias_columns(
        game_key=namespaced_key("game", "app_id"),
        platform_key=namespaced_key("platform", "code"),
    )
    return details.select("app_id", unpivot_records(flags)).select(
        *keys, "is_supported"
    )


def build_combined_game_dimension(
    snapshots: DataFrame, details: DataFrame
) -> DataFrame:
    """Build the game dimension with ``app_id``, adding apps found only in the store details."""
    snapshot_games = build_game_dimension(snapshots).select(
        "*", *alias_columns(app_id="string(appid)")
    )
    store_games = details.select(
        "*", *alias_columns(release_date="string(released_on)")
    ).select(
        namespaced_key("game", "app_id").alias("game_key"), "app_id", *GAME_ATTRIBUTES
    )
    return priority_union([snapshot_games, store_games], ["app_id"], [])


def load_platforms(
    responses: DataFrame, snapshots: DataFrame, output: str
) -> TableStore:
    """Write the game-to-platform bridge and both dimensions, then check referential integrity."""
    spark = responses.sparkSession
    with JobRun(spark, "game_platforms", output) as run:
        store = run.store
        details = stage(parse_game_details(responses))
        store.write_all(
            {
                "dim_game": build_combined_game_dimension(snapshots, details),
                "dim_platform": build_platform_dimension(spark),
                BRIDGE_TABLE: build_platform_bridge(details),
            }
        )
        relationships = [
            Relationship(
                entity, store[BRIDGE_TABLE], store[f"dim_{entity}"], f"{entity}_key"
            )
            for entity in ("game", "platform")
        ]
        run.record_checks("bridge_keys", score_relationships(relationships))
    return store
