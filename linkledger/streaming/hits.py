"""Streaming metrics from the hit-level feed, available before the daily session export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.clock import MICROS_PER_MINUTE, hour_start, to_micros
from linkledger.functions.labels import is_link_click, is_section_click
from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize
from linkledger.plans.scope import traffic_in_run
from linkledger.plans.touches import LINK_KEY
from linkledger.settings import Settings
from linkledger.sources.day_table import DatePartitionedTable, distinct_days
from linkledger.sources.partitioned_table import Patch
from linkledger.streaming.follower import StreamingJob

# Inactivity longer than this ends a session.
SESSION_GAP_MINUTES = 30

_SESSION_GAP = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"


class LinkHourlyStream(StreamingJob):
    """Maintains click and exact distinct visitor counts per link and UTC hour. Late hits are counted by event time."""

    covers_one_run = False

    def __init__(self, hits: DataFrame, root: str, settings: Settings) -> None:
        clicks = hits.filter(
            F.col("hit_at").isNotNull()
            & traffic_in_run(settings)
            & is_link_click(settings)
        )
        projected_clicks = clicks.select(
            "hit_id",
            "full_visitor_id",
            *LINK_KEY,
            hour_start("hit_at").alias("hour_start"),
            F.expr("CAST(hit_at AS DATE) AS hit_date"),
            F.expr("received_at > hit_at + INTERVAL 1 HOUR AS late"),
        )
        super().__init__(projected_clicks, root, settings)
        self.clicks = DatePartitionedTable(
            self.spark, f"{root}/clicks", "hit_date", cluster_by=["hour_start"]
        )
        self.result = DatePartitionedTable(
            self.spark, f"{root}/hours", "hit_date", cluster_by=["hour_start"]
        )
        self.state = [self.clicks]

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch_clicks = materialize(batch.distinct())
        self.clicks.append(self.clicks.missing(batch_clicks, ["hit_date", "hit_id"]))
        affected_keys = batch_clicks.select(*LINK_KEY, "hour_start", "hit_date")
        counts = (
            self.clicks.matching(affected_keys)
            .groupBy(*affected_keys.columns)
            .agg(
                F.expr("count(*) AS hit_count"),
                F.expr("count(DISTINCT full_visitor_id) AS visitors"),
                F.expr("count_if(late) AS late_hits"),
            )
        )
        self.result.merge(Patch(affected_keys, materialize(counts)))

    def read(self) -> DataFrame:
        return self.result.read().drop("hit_date")


class SessionStream(StreamingJob):
    """Maintains each visitor's sessions, including open ones. A late hit can extend a session or merge two."""

    covers_one_run = False

    def __init__(self, hits: DataFrame, root: str, settings: Settings) -> None:
        projected_hits = hits.filter(
            "full_visitor_id IS NOT NULL AND hit_at IS NOT NULL"
        ).select(
            "hit_id",
            "hit_at",
            F.expr("CAST(received_at AS DATE) AS received_date"),
            F.expr("full_visitor_id AS visitor_id"),
            is_section_click(settings).alias("landing"),
        )
        super().__init__(projected_hits, root, settings)
        self.seen = DatePartitionedTable(
            self.spark, f"{root}/seen_hits", "received_date"
        )
        self.result = DatePartitionedTable(self.spark, f"{root}/sessions", "open_until")
        self.state = [self.seen]

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        hit_key = ["received_date", "hit_id"]
        new_hits = materialize(self.seen.missing(batch.distinct(), hit_key))
        # Incrementing counts is not idempotent. To make retries safe, the sessions table records the last
        # merged batch ID, and hits are marked as seen only after the merge.
        if self.result.properties.get("batch_id") != batch_id:
            self.result.merge(
                self._extended_sessions(_build_partial_sessions(new_hits)),
                batch_id=batch_id,
            )
        self.seen.append(new_hits.select(*hit_key))

    def _extended_sessions(self, partial_sessions: DataFrame) -> Patch:
        """Build a patch that merges new partial sessions with the stored sessions they may affect."""
        affected = _merge_partial_sessions(partial_sessions).limit(0)
        if self.result.exists:
            days = distinct_days(
                partial_sessions.selectExpr("CAST(start_at AS DATE) AS day"), "day"
            )
            recent = self.result.read().filter(
                F.col("open_until") >= min(days, default=None)
            )
            earliest = partial_sessions.groupBy("visitor_id").agg(
                F.expr("min(start_at) AS earliest")
            )
            affected = skew_join(recent, earliest, ["visitor_id"]).filter(
                f"end_at + {_SESSION_GAP} >= earliest"
            )
        merged = _merge_partial_sessions(
            affected.select(*partial_sessions.columns).union(partial_sessions)
        )
        return Patch(
            affected.select("visitor_id", "start_at", "open_until"), materialize(merged)
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("open_until")


def _build_partial_sessions(hits: DataFrame) -> DataFrame:
    """Pre-aggregate each visitor's hits into time buckets one session gap long, which cannot span two sessions.

    This limits even a hot visitor ID to 48 rows per day in the downstream window function.
    """
    micros = to_micros("hit_at")
    time_bucket = (
        micros - F.pmod(micros, SESSION_GAP_MINUTES * MICROS_PER_MINUTE)
    ).alias("period")
    return (
        hits.groupBy("visitor_id", time_bucket)
        .agg(
            F.expr("min(hit_at) AS start_at"),
            F.expr("max(hit_at) AS end_at"),
            F.expr("count(*) AS hit_count"),
            F.expr("count_if(landing) AS landing_hits"),
        )
        .drop("period")
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are at most one session gap apart.

    ``open_until`` is the last day on which a hit could still extend the session.
    """
    window = Window.partitionBy("visitor_id").orderBy("start_at")
    previous_expiry = F.expr(f"max(end_at + {_SESSION_GAP})").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn("reach", previous_expiry)
        .withColumn("session", F.expr("count_if(start_at > reach)").over(window))
        .groupBy("visitor_id", "session")
        .agg(
            F.expr("min(start_at) AS start_at"),
            F.expr("max(end_at) AS end_at"),
            F.expr("sum(hit_count) AS hit_count"),
            F.expr("sum(landing_hits) AS landing_hits"),
            F.expr(f"CAST(max(end_at) + {_SESSION_GAP} AS DATE) AS open_until"),
        )
        .drop("session")
    )
