"""Entity resolution for recipient names that refer to the same vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import total
from starloom.functions.text import fold
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.session import stage


def resolve_recipient_identities(awards: DataFrame) -> DataFrame:
    """Group names linked directly or transitively by a shared UEI, and compute group totals.

    Matching ignores case and surrounding whitespace. Each group is labelled with its
    lexicographically smallest name.
    """
    name_uei_pairs = stage(
        awards.groupBy(
            *alias_columns(
                recipient=fold("recipient_name"), uei="nullif(recipient_uei, '')"
            )
        )
        .agg(*alias_columns(awards="count(*)", amount="sum(award_amount)"))
        .where("recipient != ''")
    )
    # Link each name to its UEI's smallest name, giving one edge per name rather than per pair.
    hubs = (
        name_uei_pairs.where("uei IS NOT NULL")
        .groupBy("uei")
        .agg(*alias_columns(hub="min(recipient)", names="count(*)"))
        .where("names > 1")
    )
    components = connected_components(
        lookup(name_uei_pairs, hubs, ["uei"], "inner"), "recipient", "hub"
    )

    name_totals = name_uei_pairs.groupBy("recipient").agg(
        *alias_columns(awards="sum(awards)", amount="sum(amount)")
    )
    members = lookup(
        name_totals, components.withColumnRenamed("node", "recipient"), ["recipient"]
    ).withColumn("group_name", F.coalesce("root", "recipient"))
    group_totals = members.groupBy("group_name").agg(
        *alias_columns(
            group_size="count(*)",
            group_awards="sum(awards)",
            group_total=total("amount"),
        )
    )
    return lookup(
        members.select("recipient", "group_name"), group_totals, ["group_name"]
    )
