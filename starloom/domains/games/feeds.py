"""Parsers for raw store details and ownership API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import alias_columns
from starloom.functions.parsing import to_release_date
from starloom.operators.joins import enrich
from starloom.operators.selection import last_per_key
from starloom.sources.responses import Feed

APP_DETAILS = Feed(
    "app_details",
    """map<string, struct<success boolean, data struct<
        name string, type string, is_free boolean, short_description string,
        developers array<string>, publishers array<string>,
        genres array<struct<description string>>, categories array<struct<description string>>,
        recommendations struct<total bigint>, achievements struct<total int>,
        platforms struct<windows boolean, mac boolean, linux boolean>,
        release_date struct<coming_soon boolean, date string>,
        price_overview struct<initial double, final double>,
        critic struct<score int>>>>""",
)
OWNERSHIP = Feed(
    "ownership",
    """map<string, struct<name string, owners string, positive bigint, negative bigint, ccu bigint,
                          tags map<string, variant>>>""",
)
MAX_TAGS = 20


def parse_ownership_records(responses: DataFrame) -> DataFrame:
    """Parse ownership responses into one row per response and app. Missing counts default to 0."""
    # Tags are ordered by votes, but a variant sorts its keys, so read them from the raw JSON.
    # If Spark cannot parse that JSON, the body came from the fallback scan, which preserves order.
    records = OWNERSHIP.usable(responses).selectExpr(
        "response_seq",
        "request_key",
        "fetch_date",
        """explode(map_zip_with(body, ifnull(from_json(payload, 'map<string,string>'), map()),
                   (app_id, record, text) -> struct(record, text))) AS (app_id, app)""",
    )
    ordered_tags = "map_keys(from_json(app.text, 'tags map<string,string>').tags)"
    return records.select(
        "response_seq",
        "request_key",
        "fetch_date",
        "app_id",
        *alias_columns(
            game_name="app.record.name",
            owners_text="app.record.owners",
            ccu="ifnull(app.record.ccu, 0)",
            positive_reviews="ifnull(app.record.positive, 0)",
            negative_reviews="ifnull(app.record.negative, 0)",
            tags=f"slice(ifnull({ordered_tags}, map_keys(app.record.tags)), 1, {MAX_TAGS})",
        ),
    )


def parse_game_details(responses: DataFrame) -> DataFrame:
    """Return each app's latest store details, if that request succeeded."""
    entries = APP_DETAILS.latest(responses).selectExpr(
        "request_key AS app_id", "try_element_at(body, request_key) AS entry"
    )
    return (
        entries.where("entry.success")
        .select("app_id", "entry.data.*")
        .select(
            "app_id",
            *alias_columns(
                game_name="ifnull(name, '')",
                app_type="ifnull(type, '')",
                developer="ifnull(get(developers, 0), '')",
                publisher="ifnull(get(publishers, 0), '')",
                developers="concat_ws(',', developers)",
                publishers="concat_ws(',', publishers)",
                genres="concat_ws(',', genres.description)",
                categories="concat_ws(',', categories.description)",
                short_description="ifnull(short_description, '')",
                is_free="is_free IS TRUE",
                on_windows="platforms.windows IS TRUE",
                on_mac="platforms.mac IS TRUE",
                on_linux="platforms.linux IS TRUE",
                coming_soon="release_date.coming_soon IS TRUE",
                released_on=to_release_date("release_date.date"),
                list_price_usd="price_overview.initial / 100",
                price_usd="if(is_free, 0, price_overview.final / 100)",
                critic_score="critic.score",
                recommendations="ifnull(recommendations.total, 0)",
                achievements_total="ifnull(achievements.total, 0)",
            ),
        )
    )


def enrich_game_details(responses: DataFrame) -> DataFrame:
    """Enrich each app's store details with its latest ownership, player and review metrics."""
    latest_metrics = last_per_key(
        parse_ownership_records(responses), ["app_id"], ["response_seq"]
    ).select("app_id", "owners_text", "ccu", "positive_reviews", "negative_reviews")
    return enrich(parse_game_details(responses), [latest_metrics], ["app_id"])
