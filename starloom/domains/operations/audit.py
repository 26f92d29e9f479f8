"""Audit trail search."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.operations.events import EVENT_ORDER, get_distinct_events
from starloom.functions.expressions import literal
from starloom.operators.selection import top_n_rows

AUDIT_FIELDS = ("actor", "audit_type", "audit_action", "audit_status")


def search_audit_trail(
    log: DataFrame,
    audit_type: str | None = None,
    actor: str | None = None,
    since: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest ``limit`` audit events that match all given filters, newest first."""
    events = get_distinct_events(log, "audit", *AUDIT_FIELDS)
    filters = {"audit_type =": audit_type, "actor =": actor, "event_time >=": since}
    for comparison, value in filters.items():
        if value is not None:
            events = events.where(f"{comparison} {literal(value)}")
    matches = events.select("event_id", "event_time", *AUDIT_FIELDS)
    return top_n_rows(matches, [F.desc(name) for name in EVENT_ORDER], limit)
