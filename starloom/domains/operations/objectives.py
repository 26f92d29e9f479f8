"""Service level indicators (SLIs), objectives (SLOs) and error budgets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.operations.events import (
    EVENT_ORDER,
    IS_SERVER_ERROR,
    filter_events_by_kind,
)
from starloom.functions.expressions import literal, alias_columns
from starloom.functions.numbers import percent, assign_tier
from starloom.operators.reshape import unpivot_records
from starloom.operators.selection import top_n_per_group

RECENT_REQUEST_LIMIT = 10_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
BURN_THRESHOLDS = {"critical": 80, "warning": 50}


@dataclass(frozen=True)
class Objective:
    """An SLO whose target is either a minimum percentage (``is_floor``) or an upper bound."""

    name: str
    indicator: str
    target: float
    is_floor: bool = False

    @property
    def met(self) -> str:
        """SQL predicate that is true when the objective is met."""
        return (
            f"{self.indicator} {'>=' if self.is_floor else '<='} {literal(self.target)}"
        )

    @property
    def burn_pct(self) -> str:
        """SQL expression for the percentage of the error budget consumed.

        With ``is_floor``, budget is consumed only when the indicator falls below the target.
        """
        if self.is_floor:
            shortfall = f"greatest(0, {literal(self.target)} - {self.indicator})"
            return percent(shortfall, literal(100 - self.target))
        return percent(self.indicator, literal(self.target))


OBJECTIVES = (
    Objective("availability", "availability_pct", 99.5, is_floor=True),
    Objective("p95_latency", "p95_ms", 500.0),
    Objective("error_rate", "error_rate_pct", 1.0),
)


def build_sli_aggregates() -> dict[str, str]:
    """Return SQL aggregate expressions for request SLIs, using exact latency percentiles."""
    latencies = f"percentile(duration_ms, {literal(list(LATENCY_QUANTILES.values()))})"
    error_rate = percent(f"count_if({IS_SERVER_ERROR})", "count(*)")
    return {
        "requests": "count(*)",
        "errors": f"count_if({IS_SERVER_ERROR})",
        "error_rate_pct": error_rate,
        "availability_pct": f"100 - {error_rate}",
        **{
            name: f"ifnull({latencies}[{i}], 0)"
            for i, name in enumerate(LATENCY_QUANTILES)
        },
    }


def compute_slis(
    log: DataFrame, recent_requests: int = RECENT_REQUEST_LIMIT
) -> DataFrame:
    """Compute availability, error rate and exact latency percentiles per service.

    Only the latest ``recent_requests`` distinct requests of each service are included.
    """
    columns = ["service_name", *EVENT_ORDER, "http_status", "duration_ms"]
    requests = filter_events_by_kind(log, "request").select(*columns)
    newest_first = [F.desc(name) for name in EVENT_ORDER]
    latest_requests = top_n_per_group(
        requests, ["service_name"], newest_first, recent_requests, distinct=True
    )
    return latest_requests.groupBy("service_name").agg(
        *alias_columns(**build_sli_aggregates())
    )


def compute_error_budgets(
    indicators: DataFrame, objectives: Sequence[Objective] = OBJECTIVES
) -> DataFrame:
    """Return one row per service and SLO, with the service's health and worst budget status."""
    all_met = " AND ".join(objective.met for objective in objectives)
    max_burn_pct = (
        f"array_max(array({', '.join(objective.burn_pct for objective in objectives)}))"
    )
    slo_records = (
        {
            "slo": literal(objective.name),
            "requests": "requests",
            "actual": objective.indicator,
            "target": literal(float(objective.target)),
            "met": objective.met,
            "burn_rate_pct": objective.burn_pct,
            "budget_status": assign_tier(objective.burn_pct, BURN_THRESHOLDS, "ok"),
            "service_health": f"if({all_met}, 'healthy', 'degraded')",
            "service_budget": assign_tier(max_burn_pct, BURN_THRESHOLDS, "ok"),
        }
        for objective in objectives
    )
    return indicators.select("service_name", unpivot_records(slo_records))
