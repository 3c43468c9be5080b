"""Streaming alerts for orders that need attention. An alert is retracted when later data resolves it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import run_concurrently, materialize, materialize_all
from linkledger.plans.orders import (
    TRACK_KEY,
    bookings,
    clean_orders,
    clean_packs,
    clean_tracks,
)
from linkledger.settings import Settings
from linkledger.sources.bucket_table import BucketedTable
from linkledger.sources.day_table import DatePartitionedTable, distinct_days
from linkledger.sources.partitioned_table import Patch
from linkledger.streaming.follower import (
    StreamingJob,
    StaticLookup,
    side,
    union_streams,
)


class ReversalStream(StreamingJob):
    """Maintains a table of credited orders that were later cancelled or deleted, with the value to reverse.

    ``load_credits`` returns one row per credited order. Only the latest change to each of these is kept in state.
    Each batch is deduplicated to one change per order before any join, so a hot key cannot skew the joins.
    """

    def __init__(
        self,
        changes: DataFrame,
        load_credits: Callable[[], DataFrame],
        root: str,
        settings: Settings,
    ) -> None:
        reason_sql = """
            CASE WHEN is_deleted THEN 'deleted'
                 WHEN ord_status = 'cancelled' THEN 'cancelled'
                 WHEN ord_status IS NULL THEN 'no_status' END
        """
        status_changes = changes.selectExpr(
            "ord_order_id AS order_id",
            f"{reason_sql} AS reason",
            "change_id",
            "changed_at",
        )
        super().__init__(status_changes, root, settings)
        self.credits = StaticLookup(
            BucketedTable(self.spark, f"{root}/credits", ["order_id"]),
            lambda: load_credits().select(
                "order_id", "site", "event_label", "event_date", "value_usd"
            ),
        )
        self.verdicts = BucketedTable(self.spark, f"{root}/verdicts", ["order_id"])
        self.result = DatePartitionedTable(
            self.spark, f"{root}/reversals", "event_date"
        )
        self.state = [self.verdicts]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_changes(df: DataFrame) -> DataFrame:
            return materialize(
                keep_first(
                    df, ["order_id"], [F.desc("changed_at"), F.desc("change_id")]
                )
            )

        new_changes, _ = run_concurrently(
            self.spark, lambda: get_latest_changes(batch_df), self.credits.fill
        )
        candidates_df = new_changes.join(self.credits.near(new_changes), "order_id")
        if self.verdicts.exists:
            candidates_df = candidates_df.unionByName(
                self.verdicts.matching(new_changes.select("order_id"))
            )
        latest_changes = get_latest_changes(candidates_df)
        reversals = latest_changes.filter("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.result.merge(
                Patch(latest_changes.select("order_id", "event_date"), reversals)
            ),
            lambda: self.verdicts.merge(
                Patch(latest_changes.select("order_id"), latest_changes)
            ),
        )


class UntrackedOrderStream(StreamingJob):
    """Maintains the order lines with no tracking row on the order date or the next day. ``packs`` is static."""

    def __init__(
        self,
        orders: DataFrame,
        tracks: DataFrame,
        packs: DataFrame,
        root: str,
        settings: Settings,
    ) -> None:
        super().__init__(
            union_streams(line=clean_orders(orders, settings), track=tracks),
            root,
            settings,
        )
        self.packs = materialize(clean_packs(packs, settings))
        self.confirmations = DatePartitionedTable(
            self.spark, f"{root}/confirmations", "track_date"
        )
        self.result = DatePartitionedTable(self.spark, f"{root}/alerts", "order_date")
        self.state = [self.confirmations]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        tracks = clean_tracks(side(batch_df, "track"), self.settings).select(
            *TRACK_KEY, "track_date"
        )
        lines = bookings(side(batch_df, "line"), self.packs)
        tracks, lines = materialize_all(tracks.distinct(), lines.distinct())
        # Store confirmations because they may arrive before their order.
        self.confirmations.append(self.confirmations.missing(tracks, tracks.columns))
        order_dates = distinct_days(lines, "order_date")
        confirmations_in_window = self.confirmations.read(
            [*order_dates, *(day + timedelta(days=1) for day in order_dates)]
        )
        affected_lines = lines
        if self.result.exists:
            open_alerts = self.result.read(
                distinct_days(_confirmed_keys(tracks), "order_date")
            )
            affected_lines = lines.unionByName(
                _join_confirmations(open_alerts, tracks, "left_semi")
            )
        self.result.merge(
            Patch(
                affected_lines,
                materialize(
                    _join_confirmations(lines, confirmations_in_window, "left_anti")
                ),
            )
        )


def _confirmed_keys(tracks: DataFrame) -> DataFrame:
    return tracks.selectExpr(
        *TRACK_KEY, "explode(array(track_date, track_date - 1)) AS order_date"
    )


def _join_confirmations(lines: DataFrame, tracks: DataFrame, how: str) -> DataFrame:
    return lines.join(_confirmed_keys(tracks), [*TRACK_KEY, "order_date"], how).select(
        *lines.columns
    )
