"""Parsers for raw responses from the advisory, known-exploited and EPSS feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.functions.parsing import to_date, to_number, to_timestamp
from starloom.operators.selection import last_per_key
from starloom.sources.responses import LANDING_ORDER, Feed

_CVSS_METRICS_SCHEMA = (
    "array<struct<cvssData struct<baseScore double, baseSeverity string>>>"
)
ADVISORIES = Feed(
    "cves",
    f"""vulnerabilities array<struct<cve struct<
        id string, published string,
        descriptions array<struct<lang string, value string>>,
        metrics struct<cvssMetricV31 {_CVSS_METRICS_SCHEMA}, cvssMetricV30 {_CVSS_METRICS_SCHEMA}, cvssMetricV2 {_CVSS_METRICS_SCHEMA}>,
        weaknesses array<struct<description array<struct<value string>>>>>>>""",
)
EXPLOITED = Feed(
    "exploited", "vulnerabilities array<struct<cveID string, dateAdded string>>"
)
EXPLOIT_SCORES = Feed("exploit_scores", "data array<struct<cve string, epss string>>")

MAX_SUMMARY_LENGTH = 500


def parse_advisories(responses: DataFrame) -> DataFrame:
    """Return the last ingested advisory per CVE, with scores, CWEs and an English description."""
    cvss_v3_data = "coalesce(get(metrics.cvssMetricV31, 0), get(metrics.cvssMetricV30, 0)).cvssData"
    english_description = (
        "get(filter(descriptions, entry -> entry.lang = 'en'), 0).value"
    )
    weakness_values = "flatten(array_compact(weaknesses.description)).value"
    records = (
        ADVISORIES.records(responses, "body.vulnerabilities")
        .select(*LANDING_ORDER, "record.cve.*")
        .where("id IS NOT NULL")
        .select(
            *LANDING_ORDER,
            *alias_columns(
                cve_id="id",
                published=to_timestamp("published"),
                cvss_v3=f"{cvss_v3_data}.baseScore",
                cvss_v2="get(metrics.cvssMetricV2, 0).cvssData.baseScore",
                severity=f"ifnull({cvss_v3_data}.baseSeverity, 'UNKNOWN')",
                weaknesses=f"filter({weakness_values}, value -> startswith(value, 'CWE-'))",
                description=f"nullif(left({english_description}, {MAX_SUMMARY_LENGTH}), '')",
            ),
        )
    )
    return last_per_key(records, ["cve_id"], LANDING_ORDER).drop(*LANDING_ORDER)


def exploited_catalog(responses: DataFrame) -> DataFrame:
    """Return each known exploited CVE with the date it was first added to the catalog."""
    return (
        EXPLOITED.records(responses, "body.vulnerabilities")
        .where("record.cveID IS NOT NULL")
        .groupBy(*alias_columns(cve_id="record.cveID"))
        .agg(F.min(to_date("record.dateAdded")).alias("date_added"))
    )


def parse_exploit_probabilities(responses: DataFrame) -> DataFrame:
    """Return the last ingested exploit probability (``epss``) for each CVE."""
    records = EXPLOIT_SCORES.records(responses, "body.data").select(
        *LANDING_ORDER,
        *alias_columns(cve_id="record.cve", epss=to_number("record.epss")),
    )
    return last_per_key(records, ["cve_id"], LANDING_ORDER).drop(*LANDING_ORDER)
