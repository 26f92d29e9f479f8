"""Spending KPIs over typed award rows. Amounts are summed as decimals, so ties are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.domains.awards.cleaning import AGENCY, AWARD_TYPES, CONTRACT_TYPES, VENDOR
from starloom.domains.geography import STATE_NAMES, TERRITORY_NAMES
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.numbers import mean, percent, assign_tier, total
from starloom.functions.text import decode
from starloom.operators.concentration import concentration
from starloom.operators.ordering import with_rank
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.reshape import with_breakdowns
from starloom.operators.selection import top_n_rows
from starloom.session import stage

# Industry sectors by the first two digits of the NAICS code.
SECTORS = {
    "23": "Construction",
    "33": "Manufacturing",
    "48": "Transportation",
    "51": "Information",
    "52": "Finance/Insurance",
    "54": "Professional Services",
    "56": "Administrative Services",
    "61": "Educational Services",
    "62": "Health Care",
    "72": "Accommodation/Food",
}
HHI_THRESHOLDS = {"Highly Concentrated": 2500, "Moderately Concentrated": 1500}
AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _explode_scopes(awards: DataFrame) -> DataFrame:
    """Emit each award once with ``scope`` 'all' and once with its fiscal year, if not null."""
    return with_breakdowns(awards, {"all": "'all'", "year": "fiscal_year"}, "scope")


def spend_trends(cleaned: DataFrame) -> DataFrame:
    """Aggregate spending per agency, fiscal year and quarter, with quarter-over-quarter change."""
    period_cols = ["fiscal_year", "fiscal_quarter"]
    agency_quarter_df = cleaned.groupBy(*AGENCY, *period_cols).agg(
        *alias_columns(spend="sum(award_amount)", amounts="count(award_amount)")
    )
    grain_expr = """CASE WHEN grouping(fiscal_year) = 1 THEN 'agency'
                    WHEN grouping(fiscal_quarter) = 1 THEN 'year' ELSE 'quarter' END"""
    rollup_df = (
        agency_quarter_df.groupingSets(
            [list(AGENCY), period_cols[:1], period_cols], *AGENCY, *period_cols
        )
        .agg(
            *alias_columns(
                grain=grain_expr, total_spend=total("spend"), award_count="sum(amounts)"
            )
        )
        .where("grain = 'agency' OR fiscal_year IS NOT NULL")
    )
    prev_spend = F.lag("total_spend").over(
        Window.partitionBy("grain", *AGENCY).orderBy(*period_cols)
    )
    return rollup_df.withColumn("previous", prev_spend).select(
        "grain",
        *alias_columns(
            group_name="coalesce(awarding_agency, string(fiscal_year))",
            sub_name="coalesce(awarding_sub_agency, concat('Q', fiscal_quarter), '')",
            total_spend="total_spend",
            award_count="award_count",
            avg_award="try_divide(total_spend, award_count)",
            qoq_change="if(grain = 'quarter', try_divide(total_spend, previous) - 1, NULL)",
        ),
    )


def vendor_concentration(cleaned: DataFrame) -> DataFrame:
    """Compute top vendor shares and the Herfindahl-Hirschman index, overall and per fiscal year."""
    vendor_spend_df = (
        _explode_scopes(cleaned)
        .groupBy("scope", *VENDOR)
        .agg(*alias_columns(spend="coalesce(sum(award_amount), 0)"))
    )
    count_exprs = {
        "total_vendors": "count(*)",
        "vendors_with_spend": "count_if(spend > 0)",
    }
    return (
        concentration(
            vendor_spend_df, ["scope"], "spend", leaders=(10, 20), measures=count_exprs
        )
        .where("market_size != 0")
        .selectExpr(
            "scope",
            "market_size AS total_spend",
            "top_10_share",
            "top_20_share",
            "hhi",
            f"{assign_tier('hhi', HHI_THRESHOLDS, 'Unconcentrated')} AS concentration",
            *count_exprs,
        )
    )


def vendor_rank_movers(cleaned: DataFrame, limit: int = 5) -> DataFrame:
    """Return the vendors whose spending rank improved most between the last two fiscal years."""
    totals_df = stage(
        cleaned.where("fiscal_year IS NOT NULL")
        .groupBy("fiscal_year", *VENDOR)
        .agg(*alias_columns(spend="coalesce(sum(award_amount), 0)"))
    )
    latest_years_df = top_n_rows(
        totals_df.select("fiscal_year").distinct(), [F.desc("fiscal_year")], 2, "age"
    )
    recent_totals_df = totals_df.join(F.broadcast(latest_years_df), "fiscal_year")
    rank_changes_df = (
        with_rank(
            recent_totals_df, "spend_rank", "spend", ["fiscal_year"], ties="average"
        )
        .groupBy(*VENDOR)
        .agg(
            *alias_columns(
                prior_rank="max(if(age = 2, spend_rank, NULL))",
                recent_rank="max(if(age = 1, spend_rank, NULL))",
            )
        )
        .withColumn("rank_gain", F.expr("prior_rank - recent_rank"))
        .where("rank_gain IS NOT NULL")
    )
    sort_cols = [
        F.desc("rank_gain"),
        "recipient_name",
        F.asc_nulls_last("recipient_uei"),
    ]
    return top_n_rows(rank_changes_df, sort_cols, limit)


def amount_summary(cleaned: DataFrame) -> DataFrame:
    """Compute exact amount statistics and vendor and agency counts, overall and per fiscal year."""
    awards = stage(cleaned.select("fiscal_year", "award_amount", *VENDOR, *AGENCY))
    agg_exprs = {
        "total_awards": "count(*)",
        "total_spend": total("award_amount"),
        "avg_award": mean("award_amount"),
        "std_award": "stddev(award_amount)",
        "min_award": "double(min(award_amount))",
        "max_award": "double(max(award_amount))",
    }
    scoped_df = _explode_scopes(awards)
    quantiles_df = exact_quantiles(
        scoped_df, "award_amount", AMOUNT_QUANTILES, ["scope"]
    )
    summary_df = (
        scoped_df.groupBy("scope")
        .agg(*alias_columns(**agg_exprs))
        .join(quantiles_df, "scope", "left")
    )
    for name, key_cols in {"unique_vendors": VENDOR, "unique_agencies": AGENCY}.items():
        entities_df = _explode_scopes(
            awards.select(*key_cols, "fiscal_year").distinct()
        )
        counts_df = (
            entities_df.select("scope", *key_cols).distinct().groupBy("scope").count()
        )
        summary_df = summary_df.join(
            counts_df.withColumnRenamed("count", name), "scope"
        )
    return summary_df


def approx_amount_quantiles(cleaned: DataFrame) -> DataFrame:
    """Compute approximate amount quantiles per agency, plus an overall row with a null agency."""
    quantiles = literal(list(AMOUNT_QUANTILES.values()))
    percentile_expr = f"percentile_approx(amount, {quantiles}, {SKETCH_ACCURACY})"
    return (
        cleaned.where("award_amount IS NOT NULL")
        .withColumn("amount", F.expr("double(award_amount)"))
        .rollup("awarding_agency")
        .agg(
            *alias_columns(
                amount_count="count(*)",
                min_award="min(amount)",
                max_award="max(amount)",
            ),
            *alias_columns(
                **{
                    name: f"{percentile_expr}[{index}]"
                    for index, name in enumerate(AMOUNT_QUANTILES)
                }
            ),
        )
    )


def agency_spending_growth(awards: DataFrame) -> DataFrame:
    """Aggregate obligations per agency and fiscal year, with year-over-year percentage growth."""
    prev_obligated = f"lag(total_obligated) OVER (PARTITION BY {', '.join(AGENCY)} ORDER BY fiscal_year)"
    return (
        awards.where("awarding_agency IS NOT NULL AND fiscal_year IS NOT NULL")
        .groupBy(*AGENCY, "fiscal_year")
        .agg(
            *alias_columns(
                total_obligated=total("award_amount"),
                total_outlays=total("total_outlays"),
                award_count="count(award_amount)",
                avg_award=mean("award_amount"),
            )
        )
        .withColumn(
            "yoy_growth",
            F.expr(f"100 * (try_divide(total_obligated, {prev_obligated}) - 1)"),
        )
    )


def recipient_rankings(
    awards: DataFrame, recipient: str = "recipient_name"
) -> DataFrame:
    """Compute each recipient's totals and dense rank by amount awarded."""
    totals_df = (
        awards.where(F.isnotnull(recipient))
        .groupBy(recipient)
        .agg(
            *alias_columns(
                total_awards="coalesce(sum(award_amount), 0)",
                total_outlays=total("total_outlays"),
                award_count="count(award_amount)",
                avg_award=mean("award_amount"),
            )
        )
    )
    ranked_df = with_rank(stage(totals_df), "spend_rank", "total_awards", ties="dense")
    return ranked_df.withColumn("total_awards", F.expr("double(total_awards)"))


def _compute_spend_shares(breakdowns_df: DataFrame) -> DataFrame:
    """Aggregate spending per breakdown and code, with each code's share of the breakdown total."""
    totals_df = breakdowns_df.groupBy("breakdown", "code").agg(
        *alias_columns(
            amount="coalesce(sum(award_amount), 0)", award_count="count(award_amount)"
        )
    )
    totals_df = stage(totals_df)
    return (
        totals_df.groupBy("breakdown")
        .agg(*alias_columns(whole="double(sum(amount))"))
        .join(totals_df, "breakdown")
        .selectExpr(
            "breakdown",
            "code",
            "double(amount) AS total_amount",
            "award_count",
            "try_divide(double(amount), award_count) AS avg_amount",
            f"{percent('amount', 'whole')} AS pct_of_total",
        )
    )


def compute_spend_mix(awards: DataFrame) -> DataFrame:
    """Compute spending and percentage share by state, by award type and by industry sector."""
    is_state = sql_in("place_state", STATE_NAMES | TERRITORY_NAMES)
    breakdown_exprs = {
        "state": f"if({is_state}, place_state, NULL)",
        "type": "award_type",
        "sector": "left(naics_code, 2)",
    }
    award_category = F.expr(
        f"if({sql_in('code', CONTRACT_TYPES)}, 'Contract', 'Financial Assistance')"
    )
    label = F.when(F.expr("breakdown = 'type'"), award_category).when(
        F.expr("breakdown = 'sector'"), decode("code", SECTORS, "Other")
    )
    shares_df = _compute_spend_shares(with_breakdowns(awards, breakdown_exprs, "code"))
    return shares_df.select(
        "breakdown", "code", label.alias("label"), *shares_df.columns[2:]
    )


def award_type_mix(awards: DataFrame) -> DataFrame:
    """Compute spending and percentage share per award type, with the type's official name."""
    type_name = decode("code", AWARD_TYPES, "Unknown")
    shares_df = _compute_spend_shares(
        with_breakdowns(awards, {"type": "award_type"}, "code")
    )
    return shares_df.select(
        *alias_columns(award_type="code", type_name=type_name), *shares_df.columns[2:]
    )
