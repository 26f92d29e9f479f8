"""Daily coin quotes and asset categorization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import decode, invert_mapping
from starloom.operators.selection import last_per_key

# The symbols assigned to each asset category.
CATEGORY_SYMBOLS = {
    "stablecoin": ("usdt", "usdc", "busd", "dai", "tusd", "usdp", "frax", "lusd"),
    "defi": ("uni", "aave", "mkr", "comp", "crv", "snx", "yfi", "sushi", "1inch"),
    "cryptocurrency": ("btc", "bitcoin"),
    "smart_contract_platform": ("eth", "ethereum"),
}
HAS_ID = "coin_id != ''"


def get_daily_quotes(markets: DataFrame) -> DataFrame:
    """Return the latest quote for each coin and ``quote_date``."""
    quotes = markets.where(HAS_ID).withColumn("quote_date", F.to_date("extracted_at"))
    return last_per_key(
        quotes, ["coin_id", "quote_date"], ["extracted_at", "quote_seq"]
    )


def get_latest_quotes(markets: DataFrame) -> DataFrame:
    """Return the daily quotes for the latest date, filtering out earlier dates before the shuffle."""
    latest_date = markets.where(HAS_ID).selectExpr("date(max(extracted_at))").scalar()
    return get_daily_quotes(markets.where(F.to_date("extracted_at") == latest_date))


def asset_category() -> Column:
    """Categorize an asset by ``symbol``. Unmapped assets are tokens if they have a ``platform``."""
    default_category = F.expr("if(platform != '', 'token', 'cryptocurrency')")
    return decode("lower(symbol)", invert_mapping(CATEGORY_SYMBOLS), default_category)
