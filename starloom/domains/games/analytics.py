"""Market KPIs over the output of ``listings.with_game_estimates`` (one row per game)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.games.listings import ZERO_IF_MISSING
from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import percent, assign_tier, total
from starloom.operators.dimensional import explode_list
from starloom.operators.ordering import with_ordinal_ranks
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.reshape import with_breakdowns
from starloom.operators.selection import top_n_rows

# Minimum score for each review and critic band.
REVIEW_BANDS = {f"scores_from_{min_score}": min_score for min_score in (95, 80, 70, 40)}
LOWEST_REVIEW_BAND = "scores_below_40"
CRITIC_BANDS = {"from 90": 90, "from 80": 80, "from 70": 70}

# Input columns of the market summaries. They are scanned several times, so they are worth staging.
MARKET_METRICS = (
    *ZERO_IF_MISSING,
    "owners_estimate",
    "total_reviews",
    "review_score_pct",
    "revenue_estimate_usd",
    "critic_score",
)
ACTIVITY_PCT = percent("players_2weeks", "owners_estimate")


def market_scorecard(games: DataFrame) -> DataFrame:
    """Return one row of audience, review, price and revenue KPIs, with null aggregates set to 0."""
    unpivoted = games.selectExpr(
        "stack(2, 'score', review_score_pct, 'price', if(price_usd > 0, price_usd, NULL))"
        " AS (measure, value)"
    )
    medians = exact_quantiles(
        unpivoted, "value", {"median": 0.5}, ["measure"]
    ).selectExpr(
        "struct(max(if(measure = 'score', median, NULL)) AS score,"
        " max(if(measure = 'price', median, NULL)) AS price)"
    )
    top_by_revenue = games.orderBy(F.desc("revenue_estimate_usd")).limit(10)

    band_expr = assign_tier("review_score_pct", REVIEW_BANDS, LOWEST_REVIEW_BAND)
    band_counts = {
        name: f"count_if({band_expr} = '{name}')"
        for name in (*REVIEW_BANDS, LOWEST_REVIEW_BAND)
    }
    overall_positive_pct = percent("sum(positive_reviews)", "sum(total_reviews)")
    scorecard = games.agg(
        *alias_columns(
            games="count(*)",
            total_owners="sum(owners_estimate)",
            max_ccu="max(ccu)",
            total_playtime_hours="sum(double(owners_estimate) * average_forever / 60)",
            avg_activity_pct=f"avg({ACTIVITY_PCT}) FILTER (WHERE owners_estimate > 0)",
            positive_review_pct=overall_positive_pct,
            median_score=medians.scalar()["score"],
            **band_counts,
            free_games="count_if(price_usd = 0)",
            paid_games="count_if(price_usd > 0)",
            median_price=medians.scalar()["price"],
            total_revenue="sum(revenue_estimate_usd)",
            top_10_revenue=top_by_revenue.selectExpr(
                "sum(revenue_estimate_usd)"
            ).scalar(),
            revenue_per_owner="try_divide(sum(revenue_estimate_usd), sum(owners_estimate))",
            avg_critic_score="avg(critic_score)",
            critics_from_90="count_if(critic_score >= 90)",
        )
    )
    return scorecard.fillna(0)


def summarize_price_models(games: DataFrame) -> DataFrame:
    """Aggregate audience, playtime, review and price metrics for free, paid and all games."""
    price_model_expr = (
        "CASE WHEN price_usd = 0 THEN 'free' WHEN price_usd > 0 THEN 'paid' END"
    )
    segmented_games = with_breakdowns(
        games, {"all": "'all'", "price": price_model_expr}, "price_model"
    )
    totals = segmented_games.groupBy("price_model").agg(
        *alias_columns(
            games="count(*)",
            active_players="sum(players_2weeks)",
            avg_ccu="avg(ccu)",
            positive_reviews="sum(positive_reviews)",
            negative_reviews="sum(negative_reviews)",
            avg_review_score="avg(review_score_pct)",
            avg_price="avg(price_usd)",
            max_price="max(price_usd)",
            avg_revenue="avg(revenue_estimate_usd)",
            avg_playtime_hours="avg(average_forever) / 60",
        )
    )
    quantiles = {"median_playtime_hours": 0.5}
    median_playtime = exact_quantiles(
        segmented_games, "median_forever / 60", quantiles, ["price_model"]
    )
    return totals.join(median_playtime, "price_model")


def genre_performance(games: DataFrame) -> DataFrame:
    """Aggregate games, owners, revenue and reviews by genre.

    A game is counted in full in each of its genres.
    """
    genre_stats = (
        explode_list(games, "genres", "genre")
        .groupBy("genre")
        .agg(
            *alias_columns(
                game_count="count(*)",
                total_owners="sum(owners_estimate)",
                total_revenue="sum(revenue_estimate_usd)",
                avg_review_score="avg(review_score_pct)",
                avg_playtime_min="avg(average_forever)",
                # Sum as decimal so that equal revenues tie regardless of summation order.
                exact_revenue="sum(try_cast(revenue_estimate_usd AS decimal(28,5)))",
            )
        )
    )
    rank_columns = {
        "games_rank": "game_count",
        "owners_rank": "total_owners",
        "revenue_rank": "exact_revenue",
    }
    return with_ordinal_ranks(genre_stats, "genre", rank_columns).drop("exact_revenue")


def compute_engagement_ratios(games: DataFrame) -> DataFrame:
    """Compute activity, concurrency, retention and sentiment for every game with owners."""
    return games.where("owners_estimate > 0").select(
        "appid",
        *alias_columns(
            owners="owners_estimate",
            activity_rate_pct=ACTIVITY_PCT,
            ccu_ratio="try_divide(ccu, owners_estimate)",
            hours_played="average_forever div 60",
            retention_proxy="try_divide(median_forever, average_forever)",
            sentiment="2 * (try_divide(positive_reviews, total_reviews) - 0.5)",
        ),
    )


def critic_bands(games: DataFrame) -> DataFrame:
    """Aggregate game counts, scores and revenue by critic score band, excluding unscored games."""
    return (
        games.where("critic_score IS NOT NULL")
        .groupBy(
            *alias_columns(band=assign_tier("critic_score", CRITIC_BANDS, "below 70"))
        )
        .agg(
            *alias_columns(
                games="count(*)",
                avg_critic_score="avg(critic_score)",
                avg_review_score="avg(review_score_pct)",
                total_revenue=total("revenue_estimate_usd"),
            )
        )
    )


def top_games(games: DataFrame, limit: int = 20) -> DataFrame:
    """Return the games with the highest estimated revenue."""
    metric_columns = [
        "owners_estimate",
        "price_usd",
        "revenue_estimate_usd",
        "review_score_pct",
    ]
    order_by = [F.desc("revenue_estimate_usd"), "appid"]
    return top_n_rows(
        games.select("appid", "game_name", *metric_columns), order_by, limit
    )
