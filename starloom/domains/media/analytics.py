"""Rating, genre and talent KPIs over a catalog of titles and their ratings."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.functions.numbers import bin_index, rounded_quotient
from starloom.functions.text import decode
from starloom.operators.dimensional import explode_list
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_ordinal_ranks
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.reshape import unpivot_records, with_breakdowns
from starloom.operators.selection import top_n_per_group, top_n_rows

# Weight (in votes) and mean of the Bayesian prior used for weighted ratings.
PRIOR_VOTES = 25_000
PRIOR_RATING = 7
TOP_RATED_MIN_VOTES = 10_000
RANKED_GENRE_MIN_TITLES = 100
RATING_BIN_EDGES = (0, 2, 4, 5, 6, 7, 8, 9, 10)
FIRST_DECADE = 1900
RECENT_YEARS = 10

ROLES = {"actor": "actor", "actress": "actor", "director": "director"}
# Leaderboard name -> (role, minimum title count, ranking metric).
LEADERBOARDS = {
    "prolific_actors": ("actor", 5, "title_count"),
    "prolific_directors": ("director", 3, "title_count"),
    "top_rated_actors": ("actor", 10, "avg_rating"),
}

IS_RATED = "num_votes IS NOT NULL"
# Sum ratings as decimals so floating-point error cannot affect ties or the rounding of halves.
DECIMAL_RATING = "try_cast(average_rating AS decimal(20,12))"


def with_weighted_rating(ratings: DataFrame) -> DataFrame:
    """Add a fixed-prior Bayesian average, rounded to two decimals; null without votes or a rating."""
    bayesian_average = rounded_quotient(
        f"num_votes * {DECIMAL_RATING} + {PRIOR_VOTES * PRIOR_RATING}",
        f"try_add(num_votes, {PRIOR_VOTES})",
        places=2,
    )
    return ratings.withColumn(
        "weighted_rating",
        F.expr(f"if(num_votes > 0 AND average_rating > 0, {bayesian_average}, NULL)"),
    )


def top_rated_movies(catalog: DataFrame, limit: int = 250) -> DataFrame:
    """Return the top movies by weighted rating among those that meet the vote threshold."""
    movies = catalog.where(
        f"title_type = 'movie' AND average_rating > 0 AND num_votes >= {TOP_RATED_MIN_VOTES}"
    ).select("tconst", "primary_title", "start_year", "average_rating", "num_votes")
    order_by = [F.desc("weighted_rating"), F.desc("num_votes"), "tconst"]
    return top_n_rows(with_weighted_rating(movies), order_by, limit)


def compute_empirical_bayes_ratings(catalog: DataFrame) -> DataFrame:
    """Shrink ratings towards their mean, with the lower quartile of votes as the prior's weight."""
    rated_titles = catalog.where("average_rating IS NOT NULL AND num_votes > 0")
    bayesian_average = "(num_votes * average_rating + prior_votes * prior_rating) / (num_votes + prior_votes)"
    return rated_titles.select(
        "tconst",
        "average_rating",
        "num_votes",
        *alias_columns(
            prior_votes=exact_quantiles(
                rated_titles, "num_votes", {"votes": 0.25}
            ).scalar(),
            prior_rating=rated_titles.selectExpr("avg(average_rating)").scalar(),
        ),
    ).withColumn("weighted_rating", F.expr(bayesian_average))


def genre_analysis(catalog: DataFrame) -> DataFrame:
    """Aggregate titles, ratings and votes per genre; rank by size and, if large enough, by rating."""
    genre_stats = (
        explode_list(catalog, "genres", "genre")
        .groupBy("genre")
        .agg(
            *alias_columns(
                title_count="count(*)",
                avg_rating=f"double(avg({DECIMAL_RATING}))",
                total_votes="coalesce(sum(num_votes), 0)",
            )
        )
    )
    eligible_rating = f"if(title_count >= {RANKED_GENRE_MIN_TITLES}, avg_rating, NULL)"
    return with_ordinal_ranks(
        genre_stats,
        "genre",
        {"size_rank": "title_count", "rating_rank": eligible_rating},
    )


def rating_trends(catalog: DataFrame, latest_year: int = 2025) -> DataFrame:
    """Aggregate ratings and votes overall and by title type, decade, recent year and rating band."""

    def label_year_range(min_year: int, label_expr: str) -> str:
        return (
            f"if(start_year BETWEEN {min_year} AND {latest_year}, {label_expr}, NULL)"
        )

    band_labels = [f"{lower}-{upper}" for lower, upper in pairwise(RATING_BIN_EDGES)]
    group_keys = ["breakdown", "group_name"]
    breakdowns = with_breakdowns(
        catalog.where(IS_RATED),
        {
            "all": "''",
            "type": "title_type",
            "decade": label_year_range(FIRST_DECADE, "concat(start_year div 10, '0s')"),
            "year": label_year_range(latest_year - RECENT_YEARS, "start_year"),
            "band": f"get({literal(band_labels)}, {bin_index('average_rating', RATING_BIN_EDGES)})",
        },
    )
    totals = breakdowns.groupBy(*group_keys).agg(
        *alias_columns(
            title_count="count(*)",
            total_votes="sum(num_votes)",
            avg_votes="sum(num_votes) div count(*)",
            avg_rating="avg(average_rating)",
        )
    )
    medians = exact_quantiles(
        breakdowns, "average_rating", {"median_rating": 0.5}, group_keys
    )
    return totals.join(medians, group_keys, "left")


def talent_leaders(
    catalog: DataFrame, credits: DataFrame, people: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank the most prolific actors and directors, and the highest-rated actors.

    Ratings and votes are aggregated over credits, so a title counts twice for a person billed twice.
    """
    role_credits = credits.withColumn("role", decode("category", ROLES)).where(
        "role IS NOT NULL"
    )
    career_stats = (
        lookup(
            role_credits,
            catalog.select("tconst", "average_rating", "num_votes"),
            ["tconst"],
            "inner",
        )
        .groupBy("nconst", "role")
        .agg(
            *alias_columns(
                title_count="count(DISTINCT tconst)",
                avg_rating=f"double(avg({DECIMAL_RATING}))",
                total_votes="coalesce(sum(num_votes), 0)",
            )
        )
    )
    leaderboard_entries = unpivot_records(
        {
            "board": literal(leaderboard),
            "score": f"if(role = '{role}' AND title_count >= {min_titles}, double({metric}), NULL)",
        }
        for leaderboard, (role, min_titles, metric) in LEADERBOARDS.items()
    )
    candidates = (
        career_stats.select("*", leaderboard_entries)
        .where("score IS NOT NULL")
        .join(people.where("person_name IS NOT NULL"), "nconst")
    )
    return top_n_per_group(
        candidates, ["board"], [F.desc("score"), "nconst"], limit
    ).select(
        "board",
        "place",
        "nconst",
        "person_name",
        "title_count",
        "avg_rating",
        "total_votes",
    )
