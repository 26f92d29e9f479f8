"""Owner, revenue and review metrics per studio, aggregated via the game-to-studio bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.games.listings import get_latest_snapshots
from starloom.domains.games.warehouse import (
    build_company_dimension,
    build_game_dimension,
    build_snapshot_fact,
    build_studio_bridge,
)
from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import total
from starloom.plans.runs import JobRun
from starloom.quality.integrity import Relationship, score_relationships
from starloom.sources.store import Tables, TableStore

REPORT_TABLE = "analytics/studio_performance"


def studio_performance(tables: Tables) -> DataFrame:
    """Aggregate game metrics by studio and role. A game is fully attributed to each of its studios."""
    measures = {
        "game_count": "count(*)",
        "total_owners": "sum(owners_estimate)",
        "total_revenue": total("revenue_estimate_usd"),
        "avg_review_score": "avg(review_score_pct)",
    }
    return (
        tables["bridge_game_studio"]
        .join(tables["fact_game_current"], "game_key")
        .groupBy("developer_key", "role")
        .agg(*alias_columns(**measures))
        .join(tables["dim_developer"], "developer_key")
        .select(
            *alias_columns(studio_name="developer_name"),
            "role",
            "developer_key",
            *measures,
        )
    )


def load_studios(snapshots: DataFrame, output: str) -> TableStore:
    """Write the studio bridge and related tables, check referential integrity and write the report."""
    with JobRun(snapshots.sparkSession, "studios", output) as run:
        store = run.store
        games = get_latest_snapshots(snapshots)
        store.write_all(
            {
                "dim_game": build_game_dimension(snapshots),
                "dim_developer": build_company_dimension(snapshots),
                "fact_game_current": build_snapshot_fact(games),
                "bridge_game_studio": build_studio_bridge(games),
            }
        )
        relationships = [
            Relationship(
                entity,
                store["bridge_game_studio"],
                store[f"dim_{entity}"],
                f"{entity}_key",
            )
            for entity in ("game", "developer")
        ]
        run.record_checks("bridge_keys", score_relationships(relationships))
        store.write(REPORT_TABLE, studio_performance(store))
    return store
