"""Factory that connects the streaming jobs to the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.plans.run import Run
from linkledger.settings import Settings
from linkledger.sources.readers import stream_table
from linkledger.sources.stored_settings import load_stored_settings
from linkledger.streaming.alerts import ReversalStream, UntrackedOrderStream
from linkledger.streaming.attribution import (
    LastTouchStream,
    ReportStream,
    TouchStream,
    TrackedOrderStream,
)
from linkledger.streaming.hits import LinkHourlyStream, SessionStream


class StreamFactory:
    """Creates jobs that stream from ``data_dir``, one per public method. Each job needs its own ``root``.

    If ``settings`` is omitted, a resumed job uses its stored settings and a new job uses the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        settings: Settings | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._root = root
        self._settings = settings or load_stored_settings(spark, root) or Settings()
        self._files_per_batch = files_per_batch

    def touches(self) -> TouchStream:
        return TouchStream(self._follow("web_sessions"), self._root, self._settings)

    def tracked_orders(self) -> TrackedOrderStream:
        tracks = self._follow("purchase_tracks")
        return TrackedOrderStream(
            tracks, lambda: self._at_rest().transactions, self._root, self._settings
        )

    def last_touch(self) -> LastTouchStream:
        sessions = self._follow("web_sessions")
        tracks = self._follow("purchase_tracks")
        return LastTouchStream(
            sessions,
            tracks,
            lambda: self._at_rest().transactions,
            self._root,
            self._settings,
        )

    def report(self) -> ReportStream:
        sessions = self._follow("web_sessions")
        tracks = self._follow("purchase_tracks")
        return ReportStream(
            sessions,
            tracks,
            lambda: self._at_rest().transactions,
            self._root,
            self._settings,
        )

    def link_hourly(self) -> LinkHourlyStream:
        return LinkHourlyStream(self._follow("hit_feed"), self._root, self._settings)

    def sessions(self) -> SessionStream:
        return SessionStream(self._follow("hit_feed"), self._root, self._settings)

    def reversals(self) -> ReversalStream:
        changes = self._follow("order_changes")
        return ReversalStream(
            changes, lambda: self._at_rest().single_credits, self._root, self._settings
        )

    def untracked_orders(self) -> UntrackedOrderStream:
        orders = self._follow("shop_orders")
        tracks = self._follow("purchase_tracks")
        return UntrackedOrderStream(
            orders, tracks, self._at_rest().sources.packs, self._root, self._settings
        )

    def _at_rest(self) -> Run:
        return Run.open(self._spark, self._data_dir, self._settings)

    def _follow(self, table: str) -> DataFrame:
        return stream_table(self._spark, self._data_dir, table, self._files_per_batch)
