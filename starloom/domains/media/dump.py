"""Parse the four TSV files of a movie database dump into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.parsing import to_integer, to_number
from starloom.operators.selection import first_per_key, union_by_name
from starloom.session import stage
from starloom.sources.formats import split_tab_separated

# Schema of each file, in column order. Empty IDs are parsed as null.
LAYOUTS = {
    "titles": {
        "tconst": "id",
        "title_type": "string",
        "primary_title": "string",
        "original_title": "string",
        "is_adult": "flag",
        "start_year": "int",
        "end_year": "int",
        "runtime_minutes": "int",
        "genres": "string",
    },
    "ratings": {"tconst": "id", "average_rating": "double", "num_votes": "bigint"},
    "names": {
        "nconst": "id",
        "person_name": "string",
        "birth_year": "int",
        "death_year": "int",
        "professions": "string",
        "known_for": "string",
    },
    "principals": {
        "tconst": "id",
        "ordering": "int",
        "nconst": "id",
        "category": "string",
        "job": "string",
        "characters": "string",
    },
}
TITLE_TYPES = ("movie", "tvSeries", "tvMiniSeries", "short")


def read_dump_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read plain or gzipped files, keyed by layout name, as raw lines without their headers.

    Gzip is not splittable, so the lines are numbered, repartitioned and staged before parsing.
    """
    lines = union_by_name(
        spark.read.text(str(path), lineSep="\n").select(
            *alias_columns(
                file_name=literal(layout), line_text=F.rtrim("value", F.lit("\r"))
            )
        )
        for layout, path in paths.items()
    )
    numbered_lines = lines.select(
        F.monotonically_increasing_id().alias("line_seq"), "*"
    )
    data_lines = numbered_lines.where(
        "substring_index(line_text, '\\t', 1) NOT IN ('tconst', 'nconst')"
    )
    return stage(data_lines.repartition("line_seq"))


def parse_lines(dump: DataFrame, layout: str) -> DataFrame:
    """Parse every line of one file into typed columns; malformed numbers become null."""
    fields = LAYOUTS[layout]
    lines = dump.where(f"file_name = {literal(layout)}")
    return split_tab_separated(lines, "line_text", list(fields)).select(
        "line_seq",
        *(
            _cast_field(name, field_type).alias(name)
            for name, field_type in fields.items()
        ),
    )


def _cast_field(field: str, field_type: str) -> Column:
    match field_type:
        case "string":
            return F.expr(field)
        case "id":
            return F.expr(f"nullif({field}, '')")
        case "flag":
            return F.expr(f"{field} <=> '1'")
        case "double":
            return to_number(field)
    return to_integer(field, field_type)


def _parse_and_deduplicate(dump: DataFrame, layout: str, key: str) -> DataFrame:
    records = parse_lines(dump, layout).where(f"{key} IS NOT NULL")
    return first_per_key(records, [key], ["line_seq"]).drop("line_seq")


def titles(dump: DataFrame) -> DataFrame:
    """Keep the first record per title, then filter to movies, series and shorts."""
    return _parse_and_deduplicate(dump, "titles", "tconst").where(
        sql_in("title_type", TITLE_TYPES)
    )


def ratings(dump: DataFrame) -> DataFrame:
    """Return the first rating record per title, filling null vote counts with 0."""
    return _parse_and_deduplicate(dump, "ratings", "tconst").fillna(0, "num_votes")


def parse_people(dump: DataFrame) -> DataFrame:
    """Return the first record per person."""
    return _parse_and_deduplicate(dump, "names", "nconst")


def credits(dump: DataFrame) -> DataFrame:
    """Return credits deduplicated by title, person and billing order, keeping the first record."""
    records = parse_lines(dump, "principals").where(
        "tconst IS NOT NULL AND nconst IS NOT NULL"
    )
    return first_per_key(records, ["tconst", "nconst", "ordering"], ["line_seq"]).drop(
        "line_seq"
    )


def build_catalog(dump: DataFrame) -> DataFrame:
    """Left join titles to ratings. ``num_votes`` is null only for titles with no rating record."""
    return titles(dump).join(ratings(dump), "tconst", "left")
