"""Command-line interface: ``starloom <job> --input <folder> --output <folder> [options]``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.catalog import discover_queries
from starloom.domains.awards.amounts import update_amounts
from starloom.domains.awards.deliveries import load_deliveries
from starloom.domains.awards.procurement import run_procurement
from starloom.domains.awards.programs import run_programs
from starloom.domains.awards.search import run_search_etl
from starloom.domains.awards.spending import update_spending
from starloom.domains.crypto.chains import load_chains
from starloom.domains.crypto.feeds import load_candles
from starloom.domains.crypto.performance import load_performance
from starloom.domains.crypto.snapshots import EXCHANGE_SNAPSHOT
from starloom.domains.energy.forecast import run_demand_forecast
from starloom.domains.energy.interchange import load_interchange
from starloom.domains.energy.renewables import run_renewable_penetration
from starloom.domains.energy.warehouse import load_hourly_demand
from starloom.domains.financials.cohort import run_filing_cohort
from starloom.domains.financials.feeds import extract_company_facts
from starloom.domains.financials.profiles import run_company_profiles
from starloom.domains.games.dimensions import load_developers, load_game_history
from starloom.domains.games.platforms import load_platforms
from starloom.domains.games.snapshot import load_tags
from starloom.domains.games.studios import load_studios
from starloom.domains.hospitals.job import run_hospital_quality
from starloom.domains.markets.fx import run_conversion
from starloom.domains.media.warehouse import load_from_files
from starloom.domains.portfolio.history import append_stars
from starloom.domains.portfolio.verticals import VERTICALS, run_verticals
from starloom.domains.portfolio.views import WAREHOUSES
from starloom.domains.prescriptions.aggregates import (
    load_drug_utilization,
    load_prescriber_years,
)
from starloom.domains.prescriptions.intake import ingest_yearly_files
from starloom.domains.prescriptions.upkeep import (
    update_drug_years,
    update_prescriber_years,
)
from starloom.domains.sports.player_star import load_players
from starloom.domains.sports.scoreboards import backfill
from starloom.domains.vulnerabilities.job import run_vulnerability_priority
from starloom.plans.archive import archive_extract, audit_archive
from starloom.plans.etl import EtlConfig, run_csv_etl
from starloom.session import build_session
from starloom.sources.extracts import SCHEMAS, read_extract, stream_extract
from starloom.sources.formats import WRITE_OPTIONS
from starloom.sources.store import TableStore
from starloom.streaming import grid, intake, monitors, watchdog

RESPONSES = "api_responses"
SNAPSHOTS = (*VERTICALS.values(), EXCHANGE_SNAPSHOT)


@dataclass(frozen=True)
class Command:
    """A CLI job, called with the ``inputs`` extracts, or the session and input path if none."""

    job: Callable[..., object]
    inputs: Sequence[str] = ()
    options: Sequence[str] = ()
    is_stream: bool = False
    summary: str | None = None

    def run(self, spark: SparkSession, source: str, **options: object) -> None:
        """Run the job and block until it terminates."""
        reader = stream_extract if self.is_stream else read_extract
        inputs = [reader(spark, source, name) for name in self.inputs] or [
            spark,
            source,
        ]
        result = self.job(*inputs, **options)
        if self.is_stream:
            result.awaitTermination()


def _load_etl_config(path: str) -> EtlConfig:
    return EtlConfig(**json.loads(Path(path).read_text()))


def _build_monitor_command(job: Callable[..., object]) -> Command:
    return Command(
        job, ["service_log"], ["--interval", "--max-lateness"], is_stream=True
    )


OPTIONS = {
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day to take as today",
    },
    "--config": {
        "type": _load_etl_config,
        "required": True,
        "help": "a JSON file of ETL settings",
    },
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day to forecast",
    },
    "--extract": {
        "choices": list(SCHEMAS),
        "required": True,
        "help": "the extract to archive",
    },
    "--finished-days-only": {
        "action": "store_true",
        "help": "hold back each source's latest day",
    },
    "--fiscal-year": {"type": int, "help": "keep only this fiscal year"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--leagues": {"nargs": "+", "help": "only these leagues"},
    "--manifest": {
        "type": int,
        "help": "compare with this manifest and not with the latest",
    },
    "--max-idle-minutes": {"type": int, "help": "how long a running job may be silent"},
    "--max-lateness": {
        "help": "ignore events that come later than this, such as '6 hours'"
    },
    "--multi-line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether CSV values hold line breaks; saves a scan",
    },
    "--partition-by": {
        "nargs": "+",
        "required": True,
        "help": "the columns that name the folders",
    },
    "--refresh": {
        "action": "store_true",
        "help": "write again even if the output is complete",
    },
    "--states": {"nargs": "+", "help": "only these states"},
    "--targets": {"nargs": "+", "help": "the currencies to convert into"},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "ignore events after this moment",
    },
    "--verticals": {
        "nargs": "+",
        "choices": list(VERTICALS),
        "help": "only these verticals",
    },
    "--years": {
        "nargs": "+",
        "type": int,
        "required": True,
        "help": "the years to ingest",
    },
}

COMMANDS = {
    "procurement": Command(run_procurement, ["awards"], ["--as-of", "--fiscal-year"]),
    "award-deliveries": Command(load_deliveries, ["awards"]),
    "agency-spending": Command(update_spending, ["awards"]),
    "award-amounts": Command(update_amounts, ["awards"]),
    "award-programs": Command(run_programs, ["awards"]),
    "award-search": Command(run_search_etl, [RESPONSES]),
    "filing-cohort": Command(run_filing_cohort, ["filing_facts", RESPONSES]),
    "company-facts": Command(extract_company_facts, [RESPONSES], ["--refresh"]),
    "company-profiles": Command(run_company_profiles, ["filing_facts", "price_bars"]),
    "fx-conversion": Command(
        run_conversion, ["filing_facts", "fx_rates"], ["--targets"]
    ),
    "hospital-quality": Command(
        run_hospital_quality, [RESPONSES], ["--as-of", "--states"]
    ),
    "prescriber-intake": Command(
        ingest_yearly_files, options=["--years", "--multi-line"]
    ),
    "prescriber-years": Command(load_prescriber_years, ["prescriptions"]),
    "drug-utilization": Command(load_drug_utilization, ["prescriptions"]),
    "prescriber-years-upkeep": Command(update_prescriber_years, ["prescriptions"]),
    "drug-years-upkeep": Command(update_drug_years, ["prescriptions"]),
    "hourly-demand": Command(load_hourly_demand, ["grid_readings"]),
    "interchange": Command(load_interchange, ["grid_interchange", "grid_readings"]),
    "renewables": Command(run_renewable_penetration, ["grid_readings"]),
    "demand-forecast": Command(run_demand_forecast, ["grid_readings"], ["--day"]),
    "vulnerabilities": Command(run_vulnerability_priority, [RESPONSES], ["--as-of"]),
    "game-history": Command(load_game_history, ["game_snapshots"]),
    "developers": Command(load_developers, ["game_snapshots"]),
    "scoreboard-backfill": Command(backfill, [RESPONSES], ["--leagues"]),
    "players": Command(load_players, [RESPONSES, "match_results"]),
    "studios": Command(load_studios, ["game_snapshots"]),
    "chains": Command(load_chains, ["coin_markets"]),
    "coin-performance": Command(load_performance, ["coin_markets"]),
    "game-platforms": Command(load_platforms, [RESPONSES, "game_snapshots"]),
    "archive": Command(archive_extract, options=["--extract", "--partition-by"]),
    "archive-audit": Command(audit_archive, options=["--manifest"]),
    "history-append": Command(
        append_stars, ["coin_markets", RESPONSES], ["--finished-days-only"]
    ),
    "candles": Command(load_candles, [RESPONSES]),
    "game-tags": Command(load_tags, [RESPONSES]),
    "csv-etl": Command(run_csv_etl, options=["--config"]),
    "all-snapshots": Command(run_verticals, options=["--verticals"]),
    **{
        f"{job.name}-snapshot": Command(
            job.run,
            job.inputs,
            summary=f"Write the daily {job.name} star with its manifests.",
        )
        for job in SNAPSHOTS
    },
    **{
        f"{job.name}-append": Command(
            job.append,
            job.inputs,
            summary=f"Add new and late days to a stored {job.name} star.",
        )
        for job in SNAPSHOTS
    },
    **{
        f"{domain}-warehouse": Command(
            warehouse.load,
            warehouse.inputs,
            summary=f"Write the {domain} star and its reports.",
        )
        for domain, warehouse in WAREHOUSES.items()
    },
    "media-files": Command(load_from_files),
    "stream-sli": _build_monitor_command(monitors.start_sli_windows),
    "stream-error-alerts": _build_monitor_command(monitors.start_error_alerts),
    "stream-jobs": _build_monitor_command(monitors.start_job_tracker),
    "stream-watchdog": Command(
        watchdog.start_watchdog,
        ["service_log"],
        ["--interval", "--until", "--max-idle-minutes"],
        is_stream=True,
    ),
    "stream-grid": Command(
        grid.start_grid_upsert, ["grid_readings"], ["--interval"], is_stream=True
    ),
    "stream-grid-aggregates": Command(
        grid.start_grid_aggregates, ["grid_readings"], ["--interval"], is_stream=True
    ),
    "stream-intake": Command(
        intake.start_intake, [RESPONSES], ["--interval"], is_stream=True
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    for name, command in COMMANDS.items():
        summary = command.summary or _get_help_text(command.job)
        job_parser = subparsers.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        _add_path_arguments(job_parser)
        for option in command.options:
            job_parser.add_argument(option, **OPTIONS[option])

    reports_parser = subparsers.add_parser(
        "reports", help="Recompute the reports of a stored warehouse."
    )
    reports_parser.add_argument("domain", choices=list(WAREHOUSES))
    reports_parser.add_argument("folder", help="the output folder of an earlier load")

    query_parser = subparsers.add_parser(
        "query", help="Write a ready-made query's result as a table."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", metavar="name", required=True
    )
    for name, query_fn in discover_queries().items():
        subparser = query_subparsers.add_parser(name, help=_get_help_text(query_fn))
        _add_path_arguments(subparser)
        subparser.add_argument(
            "--format", choices=list(WRITE_OPTIONS), default="parquet"
        )
    return parser


def _get_help_text(function: Callable[..., object]) -> str:
    """Return the first line of a docstring as help text."""
    return function.__doc__.partition("\n")[0].replace("``", "").replace("%", "%%")


def _add_path_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", dest="source", required=True, help="the folder to read"
    )
    parser.add_argument("--output", required=True, help="the folder to write")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session()
    name = options.pop("command")
    if name == "reports":
        WAREHOUSES[options["domain"]].refresh_reports(spark, options["folder"])
    elif name == "query":
        result = discover_queries()[options["name"]](spark, options["source"])
        TableStore(spark, options["output"]).write(
            options["name"], result, options["format"]
        )
    else:
        COMMANDS[name].run(spark, **options)
