"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import files
from starloom.operators.reshape import constant_table
from starloom.session import build_session, scratch_path
from starloom.sources.extracts import SCHEMAS, read_extract

DEFAULT_SAMPLE = "sf0.01"
# The tests run thousands of tiny stages, too short to benefit from the C2 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", help=f"the subfolder of TEST_DATA_DIR to read ({DEFAULT_SAMPLE})"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a local session with an unusual UTC offset, to catch time-zone-dependent results.

    Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that holds the sample extracts at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, pytestconfig: pytest.Config) -> str:
    """Return the directory of the sample extracts that most tests read."""
    return str(data_root / (pytestconfig.getoption("sample", None) or DEFAULT_SAMPLE))


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: Path) -> Callable[[str], DataFrame]:
    """Return a function that reads a sample extract at the smallest scale factor."""
    return lambda name: read_extract(spark, str(data_root / "sf0.001"), name)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, rows: list[tuple]) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)

    return create_df


@pytest.fixture(scope="session")
def extract(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates an extract from records in ingestion order.

    Keyword arguments set default column values for all records.
    """

    def create_extract(name: str, records: list[dict], **defaults: object) -> DataFrame:
        first_column = SCHEMAS[name].split()[0]
        auto_increment = first_column.endswith(("_seq", "_id"))
        rows = (
            ({first_column: row_number} if auto_increment else {}) | defaults | record
            for row_number, record in enumerate(records, 1)
        )
        return constant_table(spark, rows, SCHEMAS[name])

    return create_extract


@pytest.fixture
def new_scratch(spark: SparkSession) -> Callable[[], set[str]]:
    """Return a function that lists the directories a test has left in the shared scratch space."""
    root = scratch_path(spark, "any").rpartition("/")[0]
    existing_dirs = set(files.list_names(spark, root))
    return lambda: set(files.list_names(spark, root)) - existing_dirs


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
