"""Store a report with its underlying rows, so it can be corrected incrementally instead of rebuilt.

Every lookup in a correction uses a table partitioned for that access pattern. A correction therefore reads only
the buckets of the affected visitors and orders, and the date partitions of their touches.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.jobs.publish import build_report_description, report_table
from linkledger.operators.joins import skew_join, null_safe_semi_join
from linkledger.operators.scratch import run_concurrently, materialize
from linkledger.plans.attribution import filter_creditable_winners, last_touch
from linkledger.plans.matching import Matches
from linkledger.plans.report import REPORT_KEY, attribution_report
from linkledger.plans.touches import VISITOR_KEY
from linkledger.settings import Settings
from linkledger.sources.bucket_table import BucketedTable
from linkledger.sources.day_table import DatePartitionedTable, distinct_days
from linkledger.sources.partitioned_table import PartitionedTable, Patch, StagedWrite
from linkledger.sources.stored_settings import ensure_settings_match

_PURCHASE_KEY = [*VISITOR_KEY, "track_time", "order_id"]


class Ledger:
    """The persisted tables of one attribution run.

    Attributes:
        touches: Touches, bucketed by visitor.
        tracked: Tracked order lines, bucketed by order.
        purchases: Every order ever tracked for a visitor, bucketed by visitor. Stale entries are harmless.
        winners: Last-touch winners, partitioned by touch date.
        report, daily_touches: Partitioned by date, or ``None`` if ``with_report`` is false.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings,
        *,
        with_report: bool = True,
    ) -> None:
        ensure_settings_match(spark, root, settings)
        self.spark = spark
        self.settings = settings
        self.touches = BucketedTable(spark, f"{root}/touches", ["visitor_id"])
        self.tracked = BucketedTable(spark, f"{root}/tracked", ["order_id"])
        self.purchases = BucketedTable(spark, f"{root}/purchases", ["visitor_id"])
        self.winners = DatePartitionedTable(spark, f"{root}/winners", "event_date")
        self.daily_touches = (
            DatePartitionedTable(spark, f"{root}/daily_touches", "event_date")
            if with_report
            else None
        )
        self.report = report_table(spark, f"{root}/report") if with_report else None

    @property
    def tables(self) -> list[PartitionedTable]:
        """The tables in reverse dependency order, from outputs to inputs."""
        tables = (
            self.report,
            self.winners,
            self.daily_touches,
            self.purchases,
            self.touches,
            self.tracked,
        )
        return [table for table in tables if table]

    @property
    def exists(self) -> bool:
        return all(table.exists for table in self.tables)

    def build(self, tracked: DataFrame, touches: DataFrame) -> None:
        """Build all tables from scratch. Both inputs are scanned multiple times."""

        def write_attribution() -> None:
            winners = materialize(last_touch(Matches(tracked, touches)))
            tasks = [lambda: self.winners.overwrite(winners)]
            if self.report:
                report_df = self._report_rows(touches, winners)
                tasks.append(
                    lambda: self.report.overwrite(
                        report_df, description=build_report_description(self.settings)
                    )
                )
            run_concurrently(self.spark, *tasks)

        dfs_by_table = {
            self.tracked: tracked,
            self.purchases: _distinct_purchases(tracked),
            self.touches: touches,
        }
        if self.daily_touches:
            dfs_by_table[self.daily_touches] = touches
        writes = [partial(table.overwrite, df) for table, df in dfs_by_table.items()]
        run_concurrently(
            self.spark, write_attribution, *writes, at_once=len(writes) + 1
        )

    def correct(self, tracked_patch: Patch, touches_patch: Patch) -> None:
        """Apply both patches, recomputing attribution only for the orders and report rows they can affect.

        ``tracked_patch`` is keyed by ``order_id``; the keys of ``touches_patch`` include ``visitor_id`` and
        ``event_date``. The affected keys are derived from the rows being replaced, so tables are committed in
        reverse dependency order, report first. After an interruption, each uncommitted table still has the
        input rows it needs, and retrying the same call completes the correction.
        """
        staged: dict[PartitionedTable, StagedWrite] = {}

        def stage_patch(table: PartitionedTable, patch: Patch) -> None:
            staged[table] = table.stage_merge(patch)

        def stage_results() -> None:
            changed_touches = materialize(
                self.touches.matching(touches_patch.keys).unionByName(
                    touches_patch.rows
                )
            )
            winners_patch = self._new_winners(
                tracked_patch, touches_patch, changed_touches
            )
            tasks = (
                [partial(stage_patch, self.winners, winners_patch)]
                if winners_patch
                else []
            )
            if self.report:
                tasks.append(
                    lambda: stage_patch(
                        self.report,
                        self._new_report_rows(
                            winners_patch, touches_patch, changed_touches
                        ),
                    )
                )
            run_concurrently(self.spark, *tasks)

        def stage_touches() -> None:
            for table in filter(None, (self.touches, self.daily_touches)):
                stage_patch(table, touches_patch)

        def stage_orders() -> None:
            if not tracked_patch.keys.isEmpty():
                stage_patch(self.tracked, tracked_patch)
                stage_patch(
                    self.purchases,
                    Patch(
                        _distinct_purchases(tracked_patch.rows),
                        _distinct_purchases(tracked_patch.rows),
                    ),
                )

        run_concurrently(self.spark, stage_results, stage_touches, stage_orders)
        for table in self.tables:
            if table in staged:
                table.commit(staged[table])

    def _new_winners(
        self, tracked_patch: Patch, touches_patch: Patch, changed_touches: DataFrame
    ) -> Patch | None:
        """Recompute winners for patched orders and orders placed at or after an added or removed touch.

        Returns ``None`` if no orders are affected.
        """
        earliest_changes = changed_touches.groupBy(*VISITOR_KEY).agg(
            F.expr("min(touch_time) AS touch_time")
        )
        purchases = self.purchases.read(self.purchases.partitions_of(changed_touches))
        affected_purchases = skew_join(purchases, earliest_changes, VISITOR_KEY).filter(
            "touch_time <= track_time"
        )
        affected_orders = materialize(
            affected_purchases.select("order_id").union(tracked_patch.keys).distinct()
        )
        buckets = self.tracked.partitions_of(affected_orders)
        if not buckets:
            return None
        old_lines = materialize(
            null_safe_semi_join(self.tracked.read(buckets), affected_orders)
        )
        old_touches = materialize(
            self.touches.matching(
                _union_all([old_lines, tracked_patch.rows], VISITOR_KEY)
            )
        )
        # An order's stored winner is a touch by one of its visitors, so only those touches' dates need scanning.
        new_winners, days = run_concurrently(
            self.spark,
            lambda: materialize(
                last_touch(
                    Matches(
                        tracked_patch.apply(old_lines), touches_patch.apply(old_touches)
                    )
                )
            ),
            lambda: distinct_days(
                _union_all([old_touches, touches_patch.rows], ["event_date"]),
                "event_date",
            ),
        )
        old_winners = null_safe_semi_join(self.winners.read(days), affected_orders)
        return Patch(
            materialize(
                _union_all(
                    [old_winners, new_winners], ["order_id", *REPORT_KEY]
                ).distinct()
            ),
            new_winners,
        )

    def _new_report_rows(
        self,
        winners_patch: Patch | None,
        touches_patch: Patch,
        changed_touches: DataFrame,
    ) -> Patch:
        """Recompute the report rows that gain or lose a touch or a credit."""
        affected_keys = _union_all(
            (
                [changed_touches, winners_patch.keys]
                if winners_patch
                else [changed_touches]
            ),
            REPORT_KEY,
        )
        days = distinct_days(affected_keys, "event_date")
        winners = (
            winners_patch.apply(self.winners.read(days))
            if winners_patch
            else self.winners.read(days)
        )
        touches = touches_patch.apply(self.daily_touches.read(days))
        return Patch(
            affected_keys,
            materialize(
                self._report_rows(
                    null_safe_semi_join(touches, affected_keys),
                    null_safe_semi_join(winners, affected_keys),
                )
            ),
        )

    def _report_rows(self, touches: DataFrame, winners: DataFrame) -> DataFrame:
        return attribution_report(
            touches, filter_creditable_winners(winners), self.settings.windows
        )


def _distinct_purchases(tracked: DataFrame) -> DataFrame:
    return tracked.select(*_PURCHASE_KEY).dropna().distinct()


def _union_all(dfs: list[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))
