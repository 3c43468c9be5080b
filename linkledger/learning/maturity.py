"""Forecast a link's transactions over its full attribution window from its first day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.scratch import materialize
from linkledger.plans.touches import LINK_KEY
from linkledger.settings import Settings

# Prior strength: a link's or site's observed rate gets half the weight at this many expected late transactions.
PRIOR_TRANSACTIONS = 3


def credit_maturity_forecast(
    report: DataFrame, model_path: str, settings: Settings
) -> DataFrame:
    """Return predictions and actuals for the last week with closed attribution windows, trained on earlier days."""
    holdout_end = settings.last_day - timedelta(hours=settings.horizon)
    holdout_start = holdout_end - timedelta(days=6)
    link_days = materialize(aggregate_link_days(report, settings))
    late_rates(link_days.filter(F.col("event_date") < holdout_start)).write.parquet(
        model_path
    )
    holdout = link_days.filter(F.col("event_date").between(holdout_start, holdout_end))
    return predict(holdout, report.sparkSession.read.parquet(model_path))


def aggregate_link_days(report: DataFrame, settings: Settings) -> DataFrame:
    """Sum sessions, and transactions in the shortest and longest attribution windows, per link and day."""
    return report.groupBy(*LINK_KEY, "event_date").agg(
        F.expr("sum(total_events) AS sessions"),
        F.expr(f"sum(total_transactions_{min(settings.windows)}) AS early"),
        F.expr(f"sum(total_transactions_{settings.horizon}) AS actual"),
    )


def late_rates(link_days: DataFrame) -> DataFrame:
    """Estimate the per-session rate of transactions that occur after the shortest attribution window.

    Each estimate is the posterior mean of a Poisson rate with a gamma prior centred on the parent level's rate.
    Rows with a null label hold site-level rates, and the row with a null site holds the overall rate.
    """
    sums = [F.expr("sum(actual - early) AS late"), F.expr("sum(sessions) AS sessions")]
    rate = F.expr(
        f"prior * (late + {PRIOR_TRANSACTIONS}) / (prior * sessions + {PRIOR_TRANSACTIONS}) AS late_rate"
    )
    overall = link_days.agg(*sums).selectExpr(
        "coalesce(late / sessions, 0) AS late_rate"
    )
    sites = (
        link_days.groupBy("site")
        .agg(*sums)
        .withColumn("prior", overall.scalar())
        .select("site", rate)
    )
    links = (
        link_days.groupBy(*LINK_KEY)
        .agg(*sums)
        .join(sites.toDF("site", "prior"), "site")
        .select(*LINK_KEY, rate)
    )
    return links.unionByName(sites, allowMissingColumns=True).unionByName(
        overall, allowMissingColumns=True
    )


def predict(link_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``predicted``, computed from ``sessions``, ``early`` and the most specific rate available for the link."""
    site_rates = rates.filter("event_label IS NULL").selectExpr(
        "site", "late_rate AS site_rate"
    )
    overall_rate = rates.filter("site IS NULL").selectExpr("max(late_rate)").scalar()
    predicted = F.col("early") + F.col("sessions") * F.coalesce(
        "late_rate", "site_rate", overall_rate
    )
    with_rates = link_days.join(rates, LINK_KEY, "left").join(
        site_rates, "site", "left"
    )
    return with_rates.select(*link_days.columns, predicted.alias("predicted"))
