"""Markov chain attribution using the removal effect of each link, computed per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.numbers import zero_if_negligible
from linkledger.operators.scratch import materialize
from linkledger.operators.walks import compute_walk_outcomes
from linkledger.plans.touches import LINK_KEY


def removal_effects(steps: DataFrame) -> DataFrame:
    """Compute the relative drop in a site's conversion probability when each link is removed.

    Removing a link loses the random walks that reach it and then convert. The probability of reaching it is its
    visits per journey divided by its expected visits in a walk that starts there. The chain is therefore solved
    once for all links instead of once per removed link.
    """
    transitions = materialize(
        steps.groupBy(*LINK_KEY, "next_label").agg(
            F.expr("count(*) AS steps"),
            F.expr(
                "count_if(next_label IS NOT NULL OR purchase_time IS NOT NULL) AS not_lost"
            ),
        )
    )
    site_totals = (
        transitions.filter("next_label IS NULL")
        .groupBy("site")
        .agg(F.expr("sum(steps) AS journeys"), F.expr("sum(not_lost) AS conversions"))
        .filter("conversions > 0")
    )
    link_visits = transitions.groupBy(*LINK_KEY).agg(F.expr("sum(steps) AS visits"))
    transition_probabilities = transitions.join(link_visits, LINK_KEY).selectExpr(
        "site AS chain",
        "event_label AS state",
        "next_label AS next_state",
        "not_lost / visits AS chance",
    )
    outcomes = compute_walk_outcomes(transition_probabilities).withColumnsRenamed(
        {"chain": "site", "state": "event_label"}
    )
    effects = materialize(
        link_visits.join(outcomes, LINK_KEY)
        .join(site_totals, "site")
        .withColumn(
            "removal_effect",
            zero_if_negligible(
                "least(visits / (1 + returns) * goal_chance / conversions, 1)"
            ),
        )
    )
    site_effects = effects.groupBy("site").agg(
        F.expr("sum(removal_effect) AS site_effect")
    )
    return effects.join(site_effects, "site").select(
        *LINK_KEY,
        F.expr("conversions / journeys AS base_probability"),
        zero_if_negligible("conversions / journeys * (1 - removal_effect)").alias(
            "probability_without"
        ),
        "removal_effect",
        zero_if_negligible("conversions * removal_effect / site_effect").alias(
            "conversion_credit"
        ),
    )
