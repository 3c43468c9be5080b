"""Streaming versions of the daily job's stages, updated incrementally as sessions and tracking rows arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from linkledger.functions.labels import with_target_columns
from linkledger.jobs.ledger import Ledger
from linkledger.operators.ranking import keep_latest
from linkledger.operators.scratch import run_concurrently, materialize
from linkledger.plans.orders import clean_tracks, tracked_lines
from linkledger.plans.touches import TOUCH_KEY, link_clicks
from linkledger.settings import Settings
from linkledger.sources.bucket_table import BucketedTable
from linkledger.sources.day_table import DatePartitionedTable
from linkledger.sources.partitioned_table import Patch
from linkledger.streaming.follower import (
    StreamingJob,
    StaticLookup,
    side,
    union_streams,
)


class TouchStream(StreamingJob):
    """Appends each landing touch exactly once, even if its session is duplicated or arrives late."""

    def __init__(self, sessions: DataFrame, root: str, settings: Settings) -> None:
        super().__init__(link_clicks(sessions, settings), root, settings)
        self.result = DatePartitionedTable(self.spark, f"{root}/touches", "event_date")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        clicks = materialize(batch_df.distinct())
        self.result.append(with_target_columns(self.result.missing(clicks, TOUCH_KEY)))


class TrackedOrderStream(StreamingJob):
    """Maintains each order's latest tracking rows. ``transactions`` returns the static, distinct order lines."""

    COLUMNS = (
        *("order_id", "site", "transaction_id", "item_key", "visitor_id"),
        *("track_session_id", "track_time", "checkout_type", "revenue", "value_usd"),
    )

    def __init__(
        self,
        tracks: DataFrame,
        transactions: Callable[[], DataFrame],
        root: str,
        settings: Settings,
    ) -> None:
        super().__init__(tracks, root, settings)
        self.lines = StaticLookup(
            BucketedTable(self.spark, f"{root}/lines", ["transaction_id"]), transactions
        )
        self.result = BucketedTable(self.spark, f"{root}/tracked", ["order_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        tracks, _ = run_concurrently(
            self.spark,
            lambda: materialize(clean_tracks(batch_df, self.settings)),
            self.lines.fill,
        )
        new_lines = tracked_lines(self.lines.near(tracks), tracks)
        self.result.merge(_build_tracking_upsert(self.result, materialize(new_lines)))

    def read(self) -> DataFrame:
        return self.result.read().select(*self.COLUMNS).distinct()


class LastTouchStream(StreamingJob):
    """Maintains each order's last-touch attribution, updating it when a later touch or tracking row arrives."""

    with_report = False

    def __init__(
        self,
        sessions: DataFrame,
        tracks: DataFrame,
        transactions: Callable[[], DataFrame],
        root: str,
        settings: Settings,
    ) -> None:
        super().__init__(
            union_streams(click=link_clicks(sessions, settings), track=tracks),
            root,
            settings,
        )
        self.lines = StaticLookup(
            BucketedTable(self.spark, f"{root}/lines", ["transaction_id"]), transactions
        )
        self.ledger = Ledger(self.spark, root, settings, with_report=self.with_report)
        self.result, *self.state = self.ledger.tables

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df, _ = run_concurrently(
            self.spark, lambda: materialize(batch_df), self.lines.fill
        )
        tracks = side(materialized_df, "track")
        clicks = side(materialized_df, "click")

        def build_tracked_lines() -> DataFrame:
            if self.ledger.exists and tracks.isEmpty():
                return self.ledger.tracked.read([])
            return materialize(
                tracked_lines(
                    self.lines.near(tracks), clean_tracks(tracks, self.settings)
                )
            )

        new_lines, touches = run_concurrently(
            self.spark,
            build_tracked_lines,
            lambda: materialize(with_target_columns(clicks.distinct())),
        )
        if self.ledger.exists:
            touches_patch = Patch(touches.select(*TOUCH_KEY), touches)
            self.ledger.correct(
                _build_tracking_upsert(self.ledger.tracked, new_lines), touches_patch
            )
        else:
            self.ledger.build(new_lines, touches)

    def read(self) -> DataFrame:
        return (
            self.result.read()
            .select("order_id", *TOUCH_KEY, "track_time", "hours")
            .distinct()
        )


class ReportStream(LastTouchStream):
    """Maintains the attribution report, retracting a link's credit when it is reattributed to another link."""

    with_report = True

    def read(self) -> DataFrame:
        return self.result.read()


def _build_tracking_upsert(table: BucketedTable, new_lines: DataFrame) -> Patch:
    """Build an upsert that keeps the latest of the new and stored tracked lines for each affected order."""
    order_ids = new_lines.select("order_id")
    if not table.exists or new_lines.isEmpty():
        return Patch(order_ids, new_lines)
    candidates_df = table.matching(order_ids).unionByName(new_lines).distinct()
    return Patch(
        order_ids, materialize(keep_latest(candidates_df, ["order_id"], "track_time"))
    )
