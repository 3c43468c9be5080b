"""Attribute each site's conversion rate to link kinds using Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.labels import TARGET_KINDS, has_target_kind
from linkledger.functions.numbers import zero_if_negligible
from linkledger.journeys.paths import JOURNEY_KEY

_NUM_KINDS = len(TARGET_KINDS)


def shapley_attribution(journey_touches: DataFrame) -> DataFrame:
    """Compute each link kind's average marginal contribution to a site's conversion rate across coalitions.

    Sets of kinds are encoded as bitmasks, so journeys reduce to counts per site and mask.
    """
    kinds = F.lit(list(TARGET_KINDS))
    mask_counts = (
        journey_touches.filter(has_target_kind())
        .withColumn("place", F.array_position(kinds, F.col("kind")).cast("int") - 1)
        .groupBy(*JOURNEY_KEY)
        .agg(F.expr("bit_or(shiftleft(1, place)) AS mix"))
        .groupBy("site", "mix")
        .agg(
            F.expr("count(*) AS journeys"),
            F.expr("count(purchase_time) AS conversions"),
        )
    )
    subset_filter = "FILTER (WHERE mix | coalition = coalition)"
    coalitions = (
        mask_counts.selectExpr(
            "*", f"explode(sequence(0, {2**_NUM_KINDS - 1})) AS coalition"
        )
        .groupBy("site", "coalition")
        .agg(
            F.expr(
                f"coalesce(sum(conversions) {subset_filter} / sum(journeys) {subset_filter}, 0) AS worth"
            ),
            F.expr("sum(IF(mix = coalition, journeys, 0)) AS journeys"),
        )
    )
    # Add a coalition's value for each member and subtract it for each non-member, weighted by the fraction
    # of permutations in which the member completes the coalition or the non-member joins it next.
    is_member = "bit_get(coalition, place)"
    num_others = f"bit_count(coalition) - {is_member}"
    weight = f"factorial({num_others}) * factorial({_NUM_KINDS - 1} - ({num_others})) / factorial({_NUM_KINDS})"
    return (
        coalitions.select("*", F.posexplode(kinds).alias("place", "kind"))
        .groupBy("site", "kind")
        .agg(
            F.expr(f"sum({is_member} * journeys) AS journeys"),
            zero_if_negligible(
                f"sum(IF({is_member} = 1, worth, -worth) * {weight})"
            ).alias("shapley_value"),
        )
    )
