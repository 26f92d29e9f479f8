"""Tests for corpus queries against their DuckDB SQL equivalents, where available."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starloom.llm import duckdb_sql, queries
from tests.compare import SPARK_TYPE_NAMES, assert_same_rows

QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "repeated_passage_removal",
    "phrase_collocations",
    "benchmark_search",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        expected = connection.sql(getattr(duckdb_sql, name.upper()))
        types = (str(sql_type).lower() for sql_type in expected.types)
        assert result_df.columns == expected.columns
        assert [dtype for _, dtype in result_df.dtypes] == [
            SPARK_TYPE_NAMES.get(t, t) for t in types
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())
