"""A configurable file ETL job: read, normalise, cast, transform, validate keys and write."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.cleaning import enforce_types, normalize_columns
from starloom.plans.runs import JobRun
from starloom.quality.gates import check_key_quality
from starloom.sources.formats import FileFormat, read_csv
from starloom.sources.store import TableStore

RESULT_TABLE = "records"
DEFAULT_KEY_COLUMNS = 3


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails and ``fail_on_error`` is set."""


@dataclass(frozen=True)
class EtlConfig:
    """Configuration for an ETL job. Columns are referenced by their normalised names.

    ``column_types`` accepts Spark types or int, float, str, bool and datetime. ``steps`` run in
    order after casting. ``key_columns`` defaults to the first three columns. ``multi_line``
    specifies whether CSV values contain line breaks; if unset, this is detected with a scan.
    """

    column_types: Mapping[str, str] = field(default_factory=dict)
    steps: Sequence[Callable[[DataFrame], DataFrame]] = ()
    key_columns: Sequence[str] = ()
    min_completeness: float = 0.95
    min_uniqueness: float = 0.99
    output_format: FileFormat = "csv"
    fail_on_error: bool = False
    multi_line: bool | None = None


def transform(rows: DataFrame, config: EtlConfig) -> DataFrame:
    """Normalise the column names, enforce the types and apply the steps, as one lazy plan."""
    rows = enforce_types(normalize_columns(rows), config.column_types)
    for step in config.steps:
        rows = rows.transform(step)
    return rows


def load(run: JobRun, rows: DataFrame, config: EtlConfig) -> None:
    """Transform rows from any source, validate their keys and write them as ``records``."""
    transformed_df = transform(rows, config)
    configured_keys = [
        name for name in config.key_columns if name in transformed_df.columns
    ]

    def validate_keys(df: DataFrame) -> list[str]:
        keys = configured_keys or df.columns[:DEFAULT_KEY_COLUMNS]
        report = check_key_quality(
            df, keys, config.min_completeness, config.min_uniqueness
        ).first()
        run.record(quality=report.asDict())
        return report.issues

    if config.fail_on_error and (issues := validate_keys(transformed_df)):
        raise QualityGateError("; ".join(issues))
    run.store.write(RESULT_TABLE, transformed_df, config.output_format)
    if not config.fail_on_error:
        validate_keys(run.store[RESULT_TABLE])


def run_csv_etl(
    spark: SparkSession, source: str, output: str, config: EtlConfig
) -> TableStore:
    """Run the job on CSV files with a header. Empty strings and nulls are both read as null."""
    with JobRun(spark, "csv_etl", output) as run:
        load(run, read_csv(spark, source, config.multi_line), config)
    return run.store
