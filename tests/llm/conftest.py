"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starloom.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def texts(table) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: table("doc_id bigint, text string", list(rows))


@pytest.fixture(scope="session")
def stored(data_dir: str) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a sample table without Spark."""

    def read_columns(name: str, *columns: str, size: str | None = None) -> list[tuple]:
        dataset_dir = Path(data_dir).with_name(size) if size else Path(data_dir)
        arrow_table = pq.read_table(
            dataset_dir / f"{name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_columns


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the tokenizer with the default vocabulary from ``TOKENIZER_DIR``."""
    return Tokenizer.from_file()


@pytest.fixture
def no_broadcasts(settings) -> None:
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
