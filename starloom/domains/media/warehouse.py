"""Film warehouse: a star schema with credits, genres and vote-weighted ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.domains.media import analytics, dump
from starloom.domains.media.views import VIEWS
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.keys import namespaced_key
from starloom.operators.calendars import observed_years
from starloom.operators.dimensional import explode_list, with_attributes
from starloom.operators.joins import restrict_to_parents
from starloom.operators.ordering import with_running_aggregates
from starloom.plans.warehouse import Warehouse
from starloom.sources.store import Tables, TableStore

# Genres commonly used by film databases.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Biography",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Film-Noir",
    "Game-Show",
    "History",
    "Horror",
    "Music",
    "Musical",
    "Mystery",
    "News",
    "Reality-TV",
    "Romance",
    "Sci-Fi",
    "Short",
    "Sport",
    "Talk-Show",
    "Thriller",
    "War",
    "Western",
)
FIRST_YEAR = 1800
LAST_YEAR = 2030
MAX_LEAD_BILLING_ORDER = 3


def write_star(store: TableStore, lines: DataFrame) -> None:
    """Write titles and people, then the ratings, credits, genres and years of the loaded titles."""
    title_key = namespaced_key("title", "tconst").alias("title_key")
    person_key = namespaced_key("person", "nconst").alias("person_key")
    genre_key = namespaced_key("genre", "genre").alias("genre_key")
    store.write_all(
        {
            "dim_title": dump.titles(lines).select(title_key, "*"),
            "dim_person": dump.parse_people(lines).select(person_key, "*"),
        }
    )

    titles = store["dim_title"]
    ratings = restrict_to_parents(dump.ratings(lines), titles, ["tconst"])
    credits = restrict_to_parents(dump.credits(lines), titles, ["tconst"])
    is_lead = F.expr(f"(ordering <= {MAX_LEAD_BILLING_ORDER}) IS TRUE").alias("is_lead")
    title_genres = explode_list(titles, "genres", "genre")
    distinct_genres = title_genres.select("genre", *alias_columns(one="1")).distinct()
    genres = with_running_aggregates(distinct_genres, [], ["genre"], {"ahead": "one"})
    attributes = alias_columns(
        genre_id="int(ahead + 1)", is_standard=sql_in("genre", STANDARD_GENRES)
    )
    years = observed_years(titles, "start_year").where(
        f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
    )
    store.write_all(
        {
            "fact_ratings": analytics.with_weighted_rating(ratings).select(
                title_key, "*"
            ),
            "fact_credits": credits.select(title_key, person_key, "*", is_lead),
            "bridge_title_genre": title_genres.select(
                "title_key", genre_key, "is_primary"
            ),
            "dim_genre": genres.select(genre_key, "genre", *attributes),
            "dim_year": years.select(
                namespaced_key("date", "year").alias("year_key"), "*"
            ),
        }
    )


def read_catalog(tables: Tables) -> DataFrame:
    """Left join the title dimension to the ratings fact table."""
    return tables["dim_title"].join(
        tables["fact_ratings"].drop("tconst"), "title_key", "left"
    )


def denormalize_titles(tables: Tables) -> DataFrame:
    """Return each title with its rating, primary genre, and genre and credit counts."""
    genre_summary = (
        with_attributes(tables["bridge_title_genre"], genre_key=tables["dim_genre"])
        .groupBy("title_key")
        .agg(
            *alias_columns(
                genre_count="count(*)",
                primary_genre="max(genre) FILTER (WHERE is_primary)",
            )
        )
    )
    credit_counts = (
        tables["fact_credits"]
        .groupBy("title_key")
        .agg(*alias_columns(credit_count="count(*)", lead_count="count_if(is_lead)"))
    )
    return (
        read_catalog(tables)
        .join(genre_summary, "title_key", "left")
        .join(credit_counts, "title_key", "left")
        .fillna(0, ["genre_count", "credit_count", "lead_count"])
    )


def write_reports(store: TableStore) -> None:
    """Write the analytics reports using only the stored star schema."""

    def build_talent_report(catalog: DataFrame) -> DataFrame:
        return analytics.talent_leaders(
            catalog, store["fact_credits"], store["dim_person"]
        )

    store.write_derived(
        read_catalog(store),
        {
            "analytics/title_rating_trends": analytics.rating_trends,
            "analytics/title_genre_analysis": analytics.genre_analysis,
            "analytics/talent_leaders": build_talent_report,
        },
    )


WAREHOUSE = Warehouse(
    domain="media",
    inputs=("title_dump",),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
)


def load_from_files(spark: SparkSession, source: str, output: str) -> TableStore:
    """Load the media warehouse from the four ``<layout>.tsv.gz`` files in ``source``."""
    paths = {layout: files.join(source, f"{layout}.tsv.gz") for layout in dump.LAYOUTS}
    return WAREHOUSE.load(dump.read_dump_files(spark, paths), output=output)
