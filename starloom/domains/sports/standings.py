"""Daily standings snapshot: a star schema built from team listings and name-value statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.sports.leagues import with_league_details
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.keys import date_key, surrogate_key
from starloom.functions.parsing import matches
from starloom.functions.text import strip
from starloom.operators.dimensional import build_bridge, build_hashed_dimension
from starloom.operators.selection import first_per_key, last_per_key
from starloom.plans.snapshot import SnapshotJob
from starloom.plans.versions import History
from starloom.session import stage
from starloom.sources.responses import LANDING_ORDER, Feed

TEAMS = Feed(
    "teams",
    """sports array<struct<leagues array<struct<teams array<struct<team struct<
        id string, displayName string, abbreviation string, location string,
        color string, alternateColor string, logos array<struct<href string>>,
        links array<struct<rel array<string>, href string>>,
        venue struct<id string, fullName string, capacity int, indoor boolean,
                     address struct<city string, state string>>>>>>>>>""",
)
STANDINGS = Feed(
    "standings",
    """children array<struct<name string, standings struct<entries array<struct<
        team struct<id string>,
        stats array<struct<name string, value double, displayValue string>>>>>>>""",
)
TEAM_DAY_KEY = ("league", "team_id", "fetch_date")
TEAM_ATTRIBUTES = (
    "team_name",
    "abbreviation",
    "location",
    "color",
    "alternate_color",
    "logo_url",
    "team_url",
)
VENUE_ATTRIBUTES = ("venue_name", "city", "state", "capacity", "indoor")


def parse_team_listings(responses: DataFrame) -> DataFrame:
    """Parse team listings and their venues, dropping teams with a null ID."""
    teams_expr = (
        "flatten(array_compact(flatten(array_compact(body.sports.leagues)).teams)).team"
    )
    return (
        TEAMS.records(responses, teams_expr)
        .where("record.id IS NOT NULL")
        .selectExpr(
            *LANDING_ORDER,
            "fetch_date",
            "request_key AS league",
            "record.id AS team_id",
            "record.displayName AS team_name",
            "record.abbreviation",
            "record.location",
            "record.color",
            "record.alternateColor AS alternate_color",
            "get(record.logos, 0).href AS logo_url",
            "get(filter(record.links, link -> get(link.rel, 0) = 'clubhouse'), 0).href AS team_url",
            "record.venue.id AS venue_id",
            "record.venue.fullName AS venue_name",
            "record.venue.capacity",
            "record.venue.indoor",
            "record.venue.address.*",
        )
    )


def parse_daily_standings(responses: DataFrame) -> DataFrame:
    """Return the latest standings entry per team and day, with statistics pivoted to columns."""

    def find_stat(*names: str) -> str:
        return f"try_element_at(filter(entry.stats, s -> {sql_in('lower(s.name)', names)}), -1)"

    def get_stat_value(*names: str) -> str:
        return f"nvl2({find_stat(*names)}, ifnull({find_stat(*names)}.value, 0), NULL)"

    def to_bigint(expr: str) -> str:
        return f"try_cast({expr} AS bigint)"

    order_columns = [*LANDING_ORDER, "entry_no"]
    entries = (
        STANDINGS.records(responses, "body.children")
        .selectExpr("*", "posexplode(record.standings.entries) AS (entry_no, entry)")
        .select(
            *order_columns,
            "fetch_date",
            *alias_columns(
                league="request_key",
                team_id="entry.team.id",
                division="record.name",
                wins=to_bigint(get_stat_value("wins")),
                losses=to_bigint(get_stat_value("losses")),
                win_pct=get_stat_value("winpercent", "winningpercent"),
                points_for=to_bigint(get_stat_value("pointsfor", "runsfor")),
                points_against=to_bigint(
                    get_stat_value("pointsagainst", "runsagainst")
                ),
                playoff_seed=to_bigint(f"{find_stat('playoffseed')}.value"),
                ties=to_bigint(get_stat_value("ties")),
                games_back=get_stat_value("gamesback"),
                division_record=f"{find_stat('divisionrecord')}.displayValue",
                conference_record=f"{find_stat('conferencerecord')}.displayValue",
                streak=f"{find_stat('streak')}.displayValue",
            ),
        )
    )
    return last_per_key(entries, TEAM_DAY_KEY, order_columns).drop(*order_columns)


def build_standings_fact(teams: DataFrame, standings: DataFrame) -> DataFrame:
    """Build one row per listed team and day, splitting streaks such as W3 into type and length."""
    streak_suffix = F.expr("substring(streak, 2)")
    streak_length = F.when(
        matches(streak_suffix, r"\d+"), streak_suffix.try_cast("bigint")
    )
    return (
        teams.select(*TEAM_DAY_KEY)
        .distinct()
        .join(standings, list(TEAM_DAY_KEY), "left")
        .select(
            "league",
            "team_id",
            *alias_columns(
                date_key=date_key("fetch_date"),
                team_key=surrogate_key("team_id", "league"),
                league_key=surrogate_key("league"),
            ),
            *standings.drop(*TEAM_DAY_KEY, "streak").columns,
            *alias_columns(
                point_differential="try_subtract(ifnull(points_for, 0), ifnull(points_against, 0))",
                streak_type="nullif(left(streak, 1), '')",
                streak_length=F.zeroifnull(streak_length),
            ),
        )
    )


def standings_star(responses: DataFrame) -> dict[str, DataFrame]:
    """Build the team, league and venue dimensions, team-venue bridge and daily fact table."""
    teams = stage(parse_team_listings(responses))
    teams_with_venue = teams.where(strip("venue_id") != "")
    venues = build_hashed_dimension(
        teams_with_venue, "venue_key", ["venue_id"], VENUE_ATTRIBUTES, LANDING_ORDER
    )
    team_natural_key = ["team_id", "league"]
    return {
        "dim_team": build_hashed_dimension(
            teams, "team_key", team_natural_key, TEAM_ATTRIBUTES, LANDING_ORDER
        ),
        "dim_league": with_league_details(
            build_hashed_dimension(teams, "league_key", ["league"])
        ),
        "dim_venue": venues,
        "bridge_team_venue": build_bridge(
            teams_with_venue, {"team_key": team_natural_key, "venue_key": ["venue_id"]}
        ),
        "fact_team_standings": build_standings_fact(
            teams, parse_daily_standings(responses)
        ),
    }


def team_states(responses: DataFrame) -> DataFrame:
    """Return daily team snapshots, using each team's first listing of the day."""
    teams = first_per_key(parse_team_listings(responses), TEAM_DAY_KEY, LANDING_ORDER)
    return teams.fillna({"team_name": "Unknown", "abbreviation": ""}).select(
        *alias_columns(team_key=surrogate_key("team_id", "league")),
        "team_id",
        "league",
        *TEAM_ATTRIBUTES,
        *alias_columns(effective_date="fetch_date"),
    )


def venue_states(responses: DataFrame) -> DataFrame:
    """Return daily venue snapshots, using each venue's first listing of the day."""
    teams_with_venue = parse_team_listings(responses).where(strip("venue_id") != "")
    venues = first_per_key(teams_with_venue, ["venue_id", "fetch_date"], LANDING_ORDER)
    return venues.fillna({"venue_name": "Unknown"}).select(
        *alias_columns(venue_key=surrogate_key("venue_id")),
        "venue_id",
        *VENUE_ATTRIBUTES,
        *alias_columns(effective_date="fetch_date"),
    )


BETTING_SNAPSHOT = SnapshotJob(
    name="betting",
    source=STANDINGS.name,
    inputs=("api_responses",),
    build_star=standings_star,
    fact="fact_team_standings",
    entity=("league", "team_id"),
    histories={
        "dim_team": History(
            ("team_id", "league"), ("team_name", "abbreviation"), team_states
        ),
        "dim_venue": History(("venue_id",), ("venue_name",), venue_states),
    },
)
