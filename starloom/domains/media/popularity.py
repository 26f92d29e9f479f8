"""Daily media snapshot: a star schema of titles ranked from the popular and trending lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.functions.keys import date_key, surrogate_key
from starloom.functions.parsing import to_date
from starloom.functions.text import decode
from starloom.operators.dimensional import build_bridge, build_hashed_dimension
from starloom.operators.ordering import with_rank
from starloom.operators.selection import last_per_key, priority_union
from starloom.plans.snapshot import SnapshotJob
from starloom.plans.versions import History
from starloom.session import stage
from starloom.sources.responses import LANDING_ORDER, Feed

LIST_SCHEMA = """results array<struct<
    id bigint, title string, name string, release_date string, first_air_date string,
    original_language string, overview string, genre_ids array<bigint>, popularity double,
    vote_average double, vote_count bigint, media_type string>>"""
# SQL expression for the media type of each list's records, in order of list precedence.
MEDIA_TYPE_BY_LIST = {
    "popular_movies": "'movie'",
    "popular_tv": "'tv'",
    "trending": "ifnull(record.media_type, 'unknown')",
}
TITLE_KEY = ("media_type", "title_id")
MAX_OVERVIEW_LENGTH = 1000
# A change in any of these columns creates a new SCD Type 2 version of a title.
TRACKED_COLUMNS = ("media_type", "title", "language", "overview", "release_text")

# Genre IDs used by the lists: movie genres first, then TV genres.
GENRE_NAMES = {
    28: "Action",
    12: "Adventure",
    16: "Animation",
    35: "Comedy",
    80: "Crime",
    99: "Documentary",
    18: "Drama",
    10751: "Family",
    14: "Fantasy",
    36: "History",
    27: "Horror",
    10402: "Music",
    9648: "Mystery",
    10749: "Romance",
    878: "Science Fiction",
    10770: "TV Movie",
    53: "Thriller",
    10752: "War",
    37: "Western",
    10759: "Action & Adventure",
    10762: "Kids",
    10763: "News",
    10764: "Reality",
    10765: "Sci-Fi & Fantasy",
    10766: "Soap",
    10767: "Talk",
    10768: "War & Politics",
}
# ISO 639-1 codes of the most common original languages.
LANGUAGE_NAMES = {
    "en": "English",
    "es": "Spanish",
    "fr": "French",
    "de": "German",
    "it": "Italian",
    "pt": "Portuguese",
    "ru": "Russian",
    "ja": "Japanese",
    "ko": "Korean",
    "zh": "Chinese",
    "hi": "Hindi",
    "ar": "Arabic",
}


def parse_list_records(responses: DataFrame, feed: str) -> DataFrame:
    """Parse one list into a common schema for movies and TV, dropping records without an ID."""
    is_movie = f"{MEDIA_TYPE_BY_LIST[feed]} = 'movie'"
    release_text = f"if({is_movie}, record.release_date, record.first_air_date)"
    return (
        Feed(feed, LIST_SCHEMA)
        .records(responses, "body.results")
        .where("record.id IS NOT NULL")
        .select(
            *LANDING_ORDER,
            "fetch_date",
            *alias_columns(
                title_id="record.id",
                media_type=MEDIA_TYPE_BY_LIST[feed],
                title=f"ifnull(if({is_movie}, record.title, record.name), 'Unknown')",
                is_trending=literal(feed == "trending"),
                release_text=release_text,
                released_on=to_date(release_text),
                language="nullif(record.original_language, '')",
                overview=f"left(record.overview, {MAX_OVERVIEW_LENGTH})",
                genre_ids="array_compact(record.genre_ids)",
                popularity="ifnull(record.popularity, 0)",
                vote_average="ifnull(record.vote_average, 0)",
                vote_count="ifnull(record.vote_count, 0)",
            ),
        )
    )


def get_daily_titles(
    responses: DataFrame, key_columns: Sequence[str] = ("title_id",)
) -> DataFrame:
    """Return one record per title and day, from the highest-priority list that contains it.

    A movie and a TV show can share an ID; pass ``TITLE_KEY`` as ``key_columns`` to keep both.
    """
    list_dfs = [parse_list_records(responses, feed) for feed in MEDIA_TYPE_BY_LIST]
    return priority_union(list_dfs, [*key_columns, "fetch_date"], LANDING_ORDER)


def discover_titles(
    titles: DataFrame,
    min_rating: float = 7.0,
    min_votes: int = 100,
    year: int | None = None,
) -> DataFrame:
    """Filter the latest record of each title and rank matches by popularity per media type."""
    matches = last_per_key(titles, TITLE_KEY, ["fetch_date"]).where(
        f"vote_average >= {min_rating} AND vote_count >= {min_votes}"
    )
    if year is not None:
        matches = matches.where(F.year("released_on") == year)
    measures = ["popularity", "vote_average", "vote_count"]
    staged = stage(
        matches.select("title_id", "media_type", "title", "released_on", *measures)
    )
    return with_rank(staged, "popularity_rank", "popularity", ["media_type"])


def build_popularity_fact(titles: DataFrame) -> DataFrame:
    """Rank each day's titles by popularity, with a separate rank among trending titles."""
    fact_columns = [
        "media_type",
        "title",
        "is_trending",
        "popularity",
        "vote_average",
        "vote_count",
    ]
    daily_metrics = titles.select(
        "title_id",
        *alias_columns(
            date_key=date_key("fetch_date"), title_key=surrogate_key("string(title_id)")
        ),
        *fact_columns,
    )
    join_keys = ["title_id", "date_key"]
    trending = with_rank(
        daily_metrics.where("is_trending"), "trending_rank", "popularity", ["date_key"]
    )
    ranked = with_rank(daily_metrics, "popularity_rank", "popularity", ["date_key"])
    return ranked.join(trending.select(*join_keys, "trending_rank"), join_keys, "left")


def popularity_star(responses: DataFrame) -> dict[str, DataFrame]:
    """Build the title, genre and language dimensions, the genre bridge and the daily fact table."""
    titles = stage(get_daily_titles(responses))
    attributes = ["media_type", "title", "released_on", "language", "overview"]
    dim_title = build_hashed_dimension(
        titles, "title_key", ["title_id"], attributes, ["fetch_date"]
    )
    title_genres = titles.selectExpr("title_id", "explode(genre_ids) AS genre_id")
    genres = build_hashed_dimension(title_genres, "genre_key", ["genre_id"])
    genre_name = decode("genre_id", GENRE_NAMES, F.expr("concat('Genre ', genre_id)"))
    languages = build_hashed_dimension(
        titles.dropna(subset="language"), "language_key", ["language"]
    )
    language_name = decode("language", LANGUAGE_NAMES, F.upper("language"))
    bridge_keys = {"title_key": ["title_id"], "genre_key": ["genre_id"]}
    return {
        "dim_title": dim_title,
        "dim_genre": genres.withColumn("genre_name", genre_name),
        "dim_language": languages.withColumn("language_name", language_name),
        "bridge_title_genre": build_bridge(title_genres, bridge_keys),
        "fact_title_metrics": build_popularity_fact(titles),
    }


def title_states(responses: DataFrame) -> DataFrame:
    """Return each title's daily attributes, from the highest-priority list that contains it."""
    return (
        get_daily_titles(responses)
        .fillna("", TRACKED_COLUMNS)
        .select(
            *alias_columns(title_key=surrogate_key("string(title_id)")),
            "title_id",
            *TRACKED_COLUMNS,
            "released_on",
            *alias_columns(effective_date="fetch_date"),
        )
    )


MEDIA_SNAPSHOT = SnapshotJob(
    name="media",
    source="title_lists",
    inputs=("api_responses",),
    build_star=popularity_star,
    fact="fact_title_metrics",
    entity=("title_id",),
    histories={"dim_title": History(("title_id",), TRACKED_COLUMNS, title_states)},
)
