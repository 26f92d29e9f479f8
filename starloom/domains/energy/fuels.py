"""Reference data for fuel codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.text import decode, invert_mapping

# The fuel codes used in hourly grid data, their categories, and the codes classified as clean.
FUEL_NAMES = {
    "COL": "Coal",
    "NG": "Natural Gas",
    "NUC": "Nuclear",
    "SUN": "Solar",
    "WND": "Wind",
    "WAT": "Hydro",
    "OTH": "Other",
    "OIL": "Petroleum",
    "BIO": "Biomass",
    "GEO": "Geothermal",
    "PS": "Pumped Storage",
    "BAT": "Battery",
    "UNK": "Unknown",
}
FUEL_CATEGORIES = {
    "Fossil": ("COL", "NG", "OIL"),
    "Nuclear": ("NUC",),
    "Renewable": ("SUN", "WND", "WAT", "BIO", "GEO"),
    "Storage": ("PS", "BAT"),
}
CLEAN_FUELS = ("NUC", "SUN", "WND", "WAT", "GEO", "BAT")

IS_RENEWABLE = sql_in("fueltype", FUEL_CATEGORIES["Renewable"])
IS_STORAGE = sql_in("fueltype", FUEL_CATEGORIES["Storage"])
IS_CLEAN = sql_in("fueltype", CLEAN_FUELS)
# The clean share of generation is based on primary energy sources, so it excludes storage.
IS_CLEAN_SOURCE = sql_in(
    "fueltype", FUEL_CATEGORIES["Renewable"] + FUEL_CATEGORIES["Nuclear"]
)


def add_fuel_attributes(df: DataFrame) -> DataFrame:
    """Add the name, category and flags for ``fueltype``. Unknown codes use the code as the name."""
    return df.select(
        "*",
        *alias_columns(
            fuel_name=decode("fueltype", FUEL_NAMES, df["fueltype"]),
            fuel_category=decode("fueltype", invert_mapping(FUEL_CATEGORIES), "Other"),
            is_renewable=IS_RENEWABLE,
            is_clean=IS_CLEAN,
        ),
    )
