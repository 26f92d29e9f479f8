"""Reference data for well-known leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import decode

# Maps each league code to its full name and sport.
LEAGUES = {
    "nfl": ("National Football League", "Football"),
    "nba": ("National Basketball Association", "Basketball"),
    "mlb": ("Major League Baseball", "Baseball"),
    "nhl": ("National Hockey League", "Hockey"),
    "ncaaf": ("NCAA Division I Football", "Football"),
    "ncaab": ("NCAA Division I Basketball", "Basketball"),
}


def with_league_details(df: DataFrame) -> DataFrame:
    """Add ``league_name`` and ``sport``. Unknown leagues use their uppercase code as the name."""
    details = decode("league", LEAGUES, F.expr("array(upper(league), 'Unknown')"))
    return df.withColumns({"league_name": details[0], "sport": details[1]})
