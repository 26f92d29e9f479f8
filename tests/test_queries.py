"""Compare each catalog query with its DuckDB reference SQL and check its physical plan."""

import importlib
import re

import pytest
from pyspark.sql import DataFrameWriter

from starloom.catalog import discover_queries
from tests.compare import assert_matches_sql

# These queries cannot be expressed in SQL, so each has a dedicated test elsewhere.
WITHOUT_SQL = {
    "all_verticals_run",
    "approx_award_quantiles",
    "approx_prescriber_reach",
    "demand_forecast_model",
    "grid_stability_indicators",
    "output_file_checksums",
    "stream_sli_hours",
    "stream_sli_windows",
    "table_validation_run",
    "valuation_multiples",
    "warehouse_sql_views",
}
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
# The only Python UDF allowed in a plan. It receives only payloads that Spark fails to parse.
JSON_FALLBACK = re.compile(r"ArrowEvalPython \[scan_refused_json\(if \(isnull\(")


def queries_with_sql():
    for name, query in discover_queries().items():
        if name not in WITHOUT_SQL:
            sql_module = importlib.import_module("..duckdb_sql", query.__module__)
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames a job writes or stages, since their plans do most of its work."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_init(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_init)
    return captured_dfs


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, written, query, sql):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    for df in (*written, result_df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        plan = JSON_FALLBACK.sub("", plan)
        assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
