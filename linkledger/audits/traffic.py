"""Audits of traffic that distorts the report: bots, dead links and traffic anomalies."""

from __future__ import annotations

import threading
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.labels import has_target_kind, with_target_columns
from linkledger.operators.joins import salted_join
from linkledger.operators.scratch import materialize
from linkledger.plans.matching import explode_targets
from linkledger.plans.orders import clean_tracks, flatten_orders
from linkledger.plans.run import Run, stage
from linkledger.plans.touches import (
    LINK_KEY,
    TOUCH_KEY,
    hits_to_clicks,
    hit_count,
    link_hits,
)
from linkledger.settings import Settings
from linkledger.sources.readers import Sources

BASELINE_DAYS = 7

# A day is anomalous if it is more than this many standard deviations from the baseline, assuming Poisson counts.
ANOMALY_STDDEV_THRESHOLD = 3


def find_bot_ids(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Return each ``visitor_id`` whose session count across the whole table exceeds the bot threshold."""
    session_counts = sessions.groupBy(F.expr("full_visitor_id AS visitor_id")).agg(
        F.expr("count(DISTINCT visit_start_time) AS sessions")
    )
    return session_counts.filter(f"sessions > {settings.bot_sessions}").select(
        "visitor_id"
    )


class RunWithoutBots(Run):
    """A run that excludes bot clicks and purchases. Clicks are filtered after column pruning."""

    def __init__(self, sources: Sources, settings: Settings) -> None:
        super().__init__(sources, settings)
        self._finding_bots = threading.Lock()

    def without_bots(self, df: DataFrame) -> DataFrame:
        """Filter out rows from bot visitors. Bot ids are the hot keys, so the join is salted."""
        with self._finding_bots:
            bots = self._bots
        return salted_join(materialize(df), bots, ["visitor_id"], "left_anti")

    @stage
    def tracks(self) -> DataFrame:
        return self.without_bots(clean_tracks(self.sources.tracks, self.settings))

    @stage
    def touches(self) -> DataFrame:
        key_cols = [name for name in TOUCH_KEY if name != "touch_time"]
        hits = link_hits(self.sources.sessions, self.settings).select(
            *key_cols, "local_time", "ambiguous"
        )
        return with_target_columns(hits_to_clicks(self.without_bots(hits.distinct())))

    @stage
    def _bots(self) -> DataFrame:
        return materialize(find_bot_ids(self.sources.sessions, self.settings))


def bot_profiles(
    sessions: DataFrame, tracks: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize each bot's traffic and purchases. Purchases indicate an id shared by many people, not a crawler."""
    session_hits = sessions.withColumn("hits", hit_count()).withColumnRenamed(
        "full_visitor_id", "visitor_id"
    )
    per_start_or_day = session_hits.groupingSets(
        [["visitor_id", "visit_start_time"], ["visitor_id", "session_date"]],
        *("visitor_id", "visit_start_time", "session_date"),
    ).agg(F.expr("max(hits) AS hits"))
    visitors = materialize(
        per_start_or_day.groupBy("visitor_id").agg(
            F.expr("count(visit_start_time) AS sessions"),
            F.expr("count(session_date) AS active_days"),
            F.expr(
                "sum(hits) FILTER (WHERE visit_start_time IS NOT NULL) AS hit_count"
            ),
        )
    )
    purchases = tracks.groupBy(F.expr("full_visitor_id AS visitor_id")).agg(
        F.expr("count(DISTINCT transaction_id) AS transactions")
    )
    total_sessions = visitors.selectExpr("sum(sessions)").scalar()
    return (
        visitors.filter(f"sessions > {settings.bot_sessions}")
        .join(purchases, "visitor_id", "left")
        .fillna(0, ["transactions"])
        .withColumn("session_share", F.col("sessions") / total_sessions)
    )


def dead_links(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Return clicked links that can never be credited because the label is malformed or the target has no sales."""
    sold_targets = (
        explode_targets(flatten_orders(orders))
        .selectExpr("kind", "target_id", "true AS sold")
        .distinct()
    )
    links = touches.groupBy(*LINK_KEY, "kind", "target_id").agg(
        F.expr("count(*) AS touches"),
        F.expr("count(DISTINCT session_id) AS sessions"),
        F.expr("min(event_date) AS first_date"),
        F.expr("max(event_date) AS last_date"),
    )
    target_reason = F.expr(
        "CASE WHEN target_id IS NULL THEN 'no_id' WHEN sold IS NULL THEN 'unsold_target' END"
    )
    return (
        links.join(sold_targets, ["kind", "target_id"], "left")
        .withColumn(
            "reason", F.when(has_target_kind(), target_reason).otherwise("no_kind")
        )
        .filter("reason IS NOT NULL")
        .select(*LINK_KEY, "reason", "touches", "sessions", "first_date", "last_date")
    )


def link_traffic_anomalies(touches: DataFrame, settings: Settings) -> DataFrame:
    """Flag each link's daily session count as spike, drop or normal relative to the preceding week's mean."""
    daily = touches.groupBy(*LINK_KEY, "event_date").agg(
        F.expr("count(DISTINCT session_id) AS sessions")
    )
    # Explode each day's count across the next seven days, which also creates rows for days with no touches.
    exploded = daily.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_DAYS})) AS age"
    ).withColumn("event_date", F.expr("event_date + age"))
    first_scored_day = settings.first_day + timedelta(days=BASELINE_DAYS)
    with_baseline = (
        exploded.filter(
            F.col("event_date").between(first_scored_day, settings.last_day)
        )
        .groupBy(*LINK_KEY, "event_date")
        .agg(
            F.expr("sum(IF(age = 0, sessions, 0)) AS sessions"),
            F.expr("sum(IF(age > 0, sessions, 0)) AS week"),
        )
    )
    # Scale both sides of the comparison by the baseline length to keep the arithmetic in integers.
    deviation = f"CAST({BASELINE_DAYS} * sessions - week AS DECIMAL(18, 0))"
    threshold = f"{ANOMALY_STDDEV_THRESHOLD**2 * BASELINE_DAYS} * greatest(week, {BASELINE_DAYS})"
    return with_baseline.selectExpr(
        *LINK_KEY,
        "event_date",
        "sessions",
        f"week / {BASELINE_DAYS} AS baseline",
        f"CASE WHEN {deviation} * {deviation} <= {threshold} THEN 'normal' WHEN {deviation} > 0 THEN 'spike' ELSE 'drop' END AS flag",
    )
