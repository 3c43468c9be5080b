"""Named queries for journeys and path-based attribution over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.journeys import markov, paths, shapley
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS, Settings


def visitor_journeys(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each visitor's converting and non-converting link sequences."""
    return paths.visitor_journeys(*Run.open(spark, data_dir, settings).sides)


def top_journey_paths(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each site's top 20 link sequences by conversion count."""
    return paths.top_journey_paths(*Run.open(spark, data_dir, settings).sides)


def shapley_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the Shapley contribution of deal links and each category link level to a site's conversion rate."""
    return shapley.shapley_attribution(
        paths.journey_touches(*Run.open(spark, data_dir, settings).sides)
    )


def markov_removal_effects(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate, for each link, the conversions its site would lose if the link were removed."""
    return markov.removal_effects(
        paths.journey_steps(*Run.open(spark, data_dir, settings).sides)
    )
