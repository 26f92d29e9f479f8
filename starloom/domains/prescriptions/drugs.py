"""Drug name resolution and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import contains_any

# Keywords for each drug class, matched as substrings of the generic name.
OPIOIDS = (
    "hydrocodone",
    "oxycodone",
    "morphine",
    "fentanyl",
    "codeine",
    "tramadol",
    "methadone",
    "buprenorphine",
    "hydromorphone",
    "oxymorphone",
)
ANTIBIOTICS = (
    "amoxicillin",
    "azithromycin",
    "ciprofloxacin",
    "doxycycline",
    "cephalexin",
    "metronidazole",
    "clindamycin",
    "sulfamethoxazole",
    "levofloxacin",
    "penicillin",
)


def with_drug_name(prescriptions: DataFrame) -> DataFrame:
    """Add ``drug_name`` from the brand name, falling back to the generic name when null."""
    return prescriptions.withColumn(
        "drug_name", F.coalesce("brand_name", "generic_name")
    )


def with_drug_classes(drugs: DataFrame) -> DataFrame:
    """Add the opioid and antibiotic flags based on the generic name."""
    return drugs.withColumns(
        {
            "is_opioid": contains_any("generic_name", OPIOIDS),
            "is_antibiotic": contains_any("generic_name", ANTIBIOTICS),
        }
    )
