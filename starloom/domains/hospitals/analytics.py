"""Comparisons of hospital star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.reshape import with_breakdowns
from starloom.operators.selection import last_per_key, union_by_name, top_n_rows
from starloom.sources.responses import LANDING_ORDER

STAR_RATINGS = range(1, 6)


def rating_comparison(hospitals: DataFrame) -> DataFrame:
    """Aggregate ratings overall, by state and by ownership. Empty input still yields the overall row."""
    group_keys = ["breakdown", "group_name"]
    expanded = with_breakdowns(
        hospitals, {"all": "''", "state": "state", "ownership": "hospital_ownership"}
    )
    measures = {
        "hospitals": "count(*)",
        "rated": "count(rating)",
        "avg_rating": "avg(rating)",
    }
    star_counts = {
        f"stars_{rating}": f"count_if(rating = {rating})" for rating in STAR_RATINGS
    }
    summary = union_by_name(
        [
            hospitals.select(
                *alias_columns(
                    breakdown="'all'", group_name="''", **measures, **star_counts
                )
            ),
            expanded.where("breakdown != 'all'")
            .groupBy(*group_keys)
            .agg(*alias_columns(**measures, **star_counts)),
        ]
    )
    medians = exact_quantiles(expanded, "rating", {"median_rating": 0.5}, group_keys)
    return summary.join(medians, group_keys, "left").select(
        *group_keys, *measures, "median_rating", *star_counts
    )


def rating_extremes(hospitals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest- and lowest-rated hospitals, breaking ties by earliest ingestion.

    Each hospital is deduplicated to its latest in-range rating. Records without an ID are excluded.
    """
    valid = hospitals.where(
        f"facility_id != '' AND rating BETWEEN {STAR_RATINGS[0]} AND {STAR_RATINGS[-1]}"
    )
    latest_ratings = last_per_key(valid, ["facility_id"], LANDING_ORDER)
    sort_orders = {"best": F.desc("rating"), "worst": F.asc("rating")}
    return union_by_name(
        top_n_rows(latest_ratings, [sort_order, *LANDING_ORDER], limit).select(
            F.lit(label).alias("board"),
            "place",
            "facility_id",
            "facility_name",
            "state",
            "rating",
        )
        for label, sort_order in sort_orders.items()
    )
