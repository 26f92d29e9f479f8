"""Register the SQL views of all eight warehouses in a single Spark session."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import files
from starloom.domains.awards.warehouse import WAREHOUSE as AWARDS
from starloom.domains.crypto.warehouse import WAREHOUSE as CRYPTO
from starloom.domains.energy.warehouse import WAREHOUSE as ENERGY
from starloom.domains.financials.warehouse import WAREHOUSE as FINANCIALS
from starloom.domains.games.warehouse import WAREHOUSE as GAMES
from starloom.domains.media.warehouse import WAREHOUSE as MEDIA
from starloom.domains.prescriptions.warehouse import WAREHOUSE as PRESCRIPTIONS
from starloom.domains.sports.warehouse import WAREHOUSE as SPORTS
from starloom.functions.expressions import literal, alias_columns
from starloom.operators.selection import union_by_name
from starloom.plans.warehouse import Warehouse
from starloom.session import run_concurrently
from starloom.sources.extracts import read_extract
from starloom.sources.store import TableStore

WAREHOUSES = {
    warehouse.domain: warehouse
    for warehouse in (
        FINANCIALS,
        AWARDS,
        PRESCRIPTIONS,
        ENERGY,
        GAMES,
        SPORTS,
        MEDIA,
        CRYPTO,
    )
}


def write_all_stars(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each warehouse's star schema and aggregates (no reports) to ``<output>/<domain>``."""

    def write_warehouse(warehouse: Warehouse) -> None:
        store = TableStore(spark, files.join(output, warehouse.domain))
        inputs = (read_extract(spark, data_dir, name) for name in warehouse.inputs)
        warehouse.write_star(store, *inputs)
        warehouse.write_aggregates(store)

    run_concurrently(
        spark,
        [partial(write_warehouse, warehouse) for warehouse in WAREHOUSES.values()],
    )


def register_all_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register views for each warehouse in ``<base_dir>/<domain>`` and return the view names."""
    stored_domains = [
        domain for domain in files.list_names(spark, base_dir) if domain in WAREHOUSES
    ]
    registrations = [
        partial(WAREHOUSES[domain].register_views, spark, files.join(base_dir, domain))
        for domain in stored_domains
    ]
    return [
        name
        for view_names in run_concurrently(spark, registrations)
        for name in view_names
    ]


def describe_views(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Return one row per registered view with its columns and current row count."""
    return union_by_name(
        spark.table(name).select(
            *alias_columns(
                domain=literal(name.partition("_")[0]),
                view_name=literal(name),
                columns=literal(", ".join(spark.table(name).columns)),
                row_count="count(*)",
            )
        )
        for name in view_names
    )
