"""Named queries that run the models on a data directory. Fitted models are saved to a new directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.audits.traffic import find_bot_ids
from linkledger.journeys.paths import journey_touches
from linkledger.learning import (
    automation,
    intervals,
    lift,
    link_weights,
    maturity,
    propensity,
    segments,
)
from linkledger.learning.activity import session_activity
from linkledger.learning.recommendations import recommend_targets
from linkledger.operators.scratch import new_scratch_path
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS, Settings
from linkledger.sources.readers import Sources

# Period before the run date that is excluded from training for models evaluated on holdout data.
HOLDOUT_PERIOD = timedelta(weeks=1)


def link_value_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate attributed value per visitor for each site and link kind, with a confidence interval."""
    run = Run.open(spark, data_dir, settings)
    bots = find_bot_ids(run.sources.sessions, settings)
    return intervals.bootstrap_value_intervals(
        intervals.visitor_values(run.sides.touches, run.single_credits, bots)
    )


def learned_link_weights(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate each link's effect on the log odds that a journey converts."""
    touches = journey_touches(*Run.open(spark, data_dir, settings).sides)
    return link_weights.learned_link_weights(
        touches, new_scratch_path(spark, "link-weights")
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict the purchase probability of each session, starting one week before the run date."""
    sources = Sources.in_folder(spark, data_dir)
    activity = session_activity(sources.sessions, sources.tracks, settings)
    return propensity.purchase_propensity(
        activity,
        settings.run_date - HOLDOUT_PERIOD,
        new_scratch_path(spark, "propensity"),
    )


def credit_maturity_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Forecast final transactions per link and day from the first 24 hours, alongside the actuals."""
    report = Run.open(spark, data_dir, settings).report
    return maturity.credit_maturity_forecast(
        report, new_scratch_path(spark, "late-rates"), settings
    )


def visitor_segments(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Segment visitors by the links they click: mostly deals, mostly one category level, or a mix of all kinds."""
    return segments.visitor_segments(
        Run.open(spark, data_dir, settings).touches, new_scratch_path(spark, "segments")
    )


def link_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Recommend five level-3 category links per visitor, holding out the run's last week."""
    touches = Run.open(spark, data_dir, settings).touches
    return recommend_targets(
        touches.filter(F.col("event_date") < settings.run_date - HOLDOUT_PERIOD)
    )


def incremental_lift(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate how many attributed orders per site would not have been placed without the links."""
    return lift.incremental_lift(
        lift.visitor_outcomes(Run.open(spark, data_dir, settings))
    )


def automated_traffic_scores(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Score each visitor for bot-like volume, timing and click patterns."""
    sources = Sources.in_folder(spark, data_dir)
    activity = session_activity(sources.sessions, sources.tracks, settings)
    return automation.automated_traffic_scores(activity, settings)
