"""Owner, review and revenue estimates from store snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import percent
from starloom.functions.parsing import to_integer
from starloom.operators.selection import last_per_key

# The developer's share of revenue after the store's commission.
DEVELOPER_SHARE = 0.7
SNAPSHOT_ORDER = ("extracted_at", "snap_seq")
ZERO_IF_MISSING = (
    "price_usd",
    "players_2weeks",
    "average_forever",
    "median_forever",
    "ccu",
    "positive_reviews",
    "negative_reviews",
)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each game's latest snapshot by extraction time rather than ingestion order."""
    return last_per_key(snapshots, ["appid"], SNAPSHOT_ORDER)


def parse_owner_range(
    df: DataFrame, range_column: str, allow_single: bool
) -> DataFrame:
    """Parse a range like ``20,000 .. 50,000`` into its bounds and their midpoint, rounded down.

    With ``allow_single``, a single number is used as both bounds. Unparseable values yield zeros.
    """
    bounds = F.split(F.expr(f"replace({range_column}, ',')"), r"\.\.")
    allowed_sizes = "1, 2" if allow_single else "2"
    is_valid = (
        f"size(_bounds) IN ({allowed_sizes}) AND _low IS NOT NULL AND _high IS NOT NULL"
    )
    midpoint = "shiftright(try_add(_low, _high), 1)"
    return (
        df.withColumn("_bounds", bounds)
        .withColumn("_low", to_integer("element_at(_bounds, 1)"))
        .withColumn("_high", to_integer("element_at(_bounds, -1)"))
        .select(
            "*",
            *alias_columns(
                owners_low=f"if({is_valid}, _low, 0)",
                owners_high=f"if({is_valid}, _high, 0)",
                owners_estimate=f"if({is_valid}, {midpoint}, 0)",
            ),
        )
        .drop("_bounds", "_low", "_high")
    )


def with_review_score(df: DataFrame) -> DataFrame:
    """Add the review count and the positive review percentage (null if there are no reviews)."""
    review_count = "positive_reviews + negative_reviews"
    score = f"if({review_count} > 0, {percent('positive_reviews', review_count)}, NULL)"
    return df.select(
        "*", *alias_columns(total_reviews=review_count, review_score_pct=score)
    )


def with_game_estimates(snapshots: DataFrame) -> DataFrame:
    """Fill null counts and prices with 0, then add owners, review score and estimated revenue."""
    filled = snapshots.fillna(0, list(ZERO_IF_MISSING))
    revenue = f"if(price_usd > 0, owners_estimate * price_usd * {DEVELOPER_SHARE}, 0)"
    scored = with_review_score(
        parse_owner_range(filled, "owners_text", allow_single=True)
    )
    return scored.withColumn("revenue_estimate_usd", F.expr(revenue))
