"""The life cycle that all warehouses share: load, validate, report and serve SQL views."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import total
from starloom.plans.runs import JobRun
from starloom.quality.conformance import check_null_limits
from starloom.session import run_concurrently
from starloom.sources.store import Tables, TableStore


@dataclass(frozen=True)
class FactChecks:
    """Post-load checks for a fact table: null rates against their limits, and grand totals."""

    table: str
    null_limits: Mapping[str, float]
    measures: Sequence[str]

    def record(self, run: JobRun) -> None:
        """Validate the stored fact table and record the results in the run log."""
        fact_df = run.store[self.table]
        run.record_checks("validation", check_null_limits(fact_df, self.null_limits))
        totals_df = fact_df.select(
            *alias_columns(**{measure: total(measure) for measure in self.measures})
        )
        run.record(grand_totals=totals_df.first().asDict())


@dataclass(frozen=True)
class Warehouse:
    """The warehouse definition for one domain.

    ``write_star`` takes a store and a DataFrame for each extract named in ``inputs``.
    ``aggregates`` are tables derived from the stored star schema for use by reports and views.
    ``write_reports`` takes only the store. ``views`` maps view names to Spark SQL, with ``{table}``
    placeholders for stored tables. ``summaries`` are small tables collected into the run log.
    """

    domain: str
    inputs: tuple[str, ...]
    write_star: Callable[..., None]
    write_reports: Callable[[TableStore], None]
    views: Mapping[str, str]
    aggregates: Mapping[str, Callable[[TableStore], DataFrame]] = field(
        default_factory=dict
    )
    checks: Sequence[FactChecks] = ()
    summaries: Mapping[str, Callable[[TableStore], DataFrame]] = field(
        default_factory=dict
    )

    def load(self, *inputs: DataFrame, output: str) -> TableStore:
        """Write the star schema, validate it and write its reports. A rerun overwrites all output."""
        spark = inputs[0].sparkSession
        with JobRun(spark, f"{self.domain}_warehouse", output) as run:
            self.write_star(run.store, *inputs)
            validations = [partial(checks.record, run) for checks in self.checks]
            run_concurrently(spark, [partial(self._analyse, run.store), *validations])
            for log_key, summarise in self.summaries.items():
                run.record(
                    **{
                        log_key: [
                            row.asDict() for row in summarise(run.store).collect()
                        ]
                    }
                )
        return run.store

    def refresh_reports(self, spark: SparkSession, folder: str) -> TableStore:
        """Recompute aggregates and reports from a stored star schema without reading raw data."""
        store = TableStore(spark, folder)
        self._analyse(store)
        return store

    def write_aggregates(self, store: TableStore) -> None:
        """Write the aggregate tables of a stored star schema so that all views can be queried."""
        store.write_all({name: build(store) for name, build in self.aggregates.items()})

    def view(self, name: str, star: Tables) -> DataFrame:
        """Return the named view over a star schema."""
        tables = {table: star[table] for table in self._tables_of(name)}
        spark = next(iter(tables.values())).sparkSession
        return spark.sql(self.views[name], **tables)

    def register_views(self, spark: SparkSession, folder: str) -> list[str]:
        """Register each view as a temporary view named ``<domain>_<view>`` and return the names.

        The underlying tables are registered the same way, for ad hoc queries.
        """
        star = TableStore(spark, folder)
        required_tables = {
            table for name in self.views for table in self._tables_of(name)
        }
        tables = {table: star[table] for table in required_tables}
        views = {name: self.view(name, tables) for name in self.views}
        for name, df in (tables | views).items():
            df.createOrReplaceTempView(f"{self.domain}_{name}")
        return [f"{self.domain}_{name}" for name in views]

    def _analyse(self, store: TableStore) -> None:
        self.write_aggregates(store)
        self.write_reports(store)

    def _tables_of(self, view_name: str) -> set[str]:
        return {
            table
            for _, table, _, _ in Formatter().parse(self.views[view_name])
            if table
        }
