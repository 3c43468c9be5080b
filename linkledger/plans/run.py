"""Pipeline stages for a single attribution run over a set of sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property, wraps
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.scratch import ScratchScope, run_concurrently, materialize
from linkledger.plans import attribution, orders
from linkledger.plans.matching import Matches
from linkledger.plans.overlap import last_touch_by_run
from linkledger.plans.report import attribution_report, count_traffic
from linkledger.plans.scope import day_in_run
from linkledger.plans.touches import landing_touches
from linkledger.settings import Settings
from linkledger.sources.readers import Sources


class MatchInputs(NamedTuple):
    tracked: DataFrame
    touches: DataFrame


def stage[T](build: Callable[[Run], T]) -> cached_property[T]:
    """Define a stage as a cached property whose scratch tables are owned by the run."""

    @wraps(build)
    def wrapper(run: Run) -> T:
        with run.scratch.collecting():
            return build(run)

    return cached_property(wrapper)


class Run:
    """An attribution run that exposes each stage as a DataFrame, built on first access.

    Stages up to ``tracked`` and ``touches`` are lazy plans. Downstream stages read from ``sides``, which
    materializes both, so the session table is scanned only once regardless of how many stages are used.
    Materialized data is released by ``close``, on exiting a ``with`` block, or on exiting the ``scratch_scope``
    in which it was created. DataFrames obtained from the run must not be used after that.
    """

    def __init__(self, sources: Sources, settings: Settings) -> None:
        self.sources = sources
        self.settings = settings
        self.scratch = ScratchScope()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Release the run's scratch tables and clear cached stages, so they are rebuilt on next access."""
        self.scratch.release()
        for name in [
            name
            for name in vars(self)
            if isinstance(getattr(type(self), name, None), cached_property)
        ]:
            delattr(self, name)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, settings: Settings) -> Self:
        return cls(Sources.in_folder(spark, data_dir), settings)

    @stage
    def lines(self) -> DataFrame:
        return orders.clean_orders(self.sources.orders, self.settings)

    @stage
    def values(self) -> DataFrame:
        return orders.order_values(self.lines)

    @stage
    def packs(self) -> DataFrame:
        return orders.clean_packs(self.sources.packs, self.settings)

    @stage
    def transactions(self) -> DataFrame:
        """Deduplicated order lines with their tracking IDs.

        Duplicates are dropped before the join because they compress too well for AQE to detect them as skew.
        """
        return orders.order_transactions(self.lines.distinct(), self.packs)

    @stage
    def bookings(self) -> DataFrame:
        return orders.bookings(self.lines, self.packs)

    @stage
    def tracks(self) -> DataFrame:
        return orders.clean_tracks(self.sources.tracks, self.settings)

    @stage
    def tracked(self) -> DataFrame:
        return orders.tracked_lines(self.transactions, self.tracks)

    @stage
    def touches(self) -> DataFrame:
        return landing_touches(self.sources.sessions, self.settings)

    @stage
    def stored_touches(self) -> DataFrame:
        return materialize(self.touches)

    @stage
    def sides(self) -> MatchInputs:
        """``tracked`` and ``touches``, materialized concurrently into scratch tables."""
        tasks = (lambda: materialize(self.tracked), lambda: self.stored_touches)
        return MatchInputs(*run_concurrently(self.sources.spark, *tasks))

    @stage
    def matches(self) -> Matches:
        return Matches(*self.sides)

    @stage
    def winners(self) -> DataFrame:
        return attribution.last_touch(self.matches)

    @stage
    def credits(self) -> DataFrame:
        return attribution.filter_creditable_winners(self.winners)

    @stage
    def single_credits(self) -> DataFrame:
        return attribution.single_credit_orders(
            self.winners, self.values, self.settings.horizon
        )

    @stage
    def report(self) -> DataFrame:
        return attribution_report(
            self.sides.touches, self.credits, self.settings.windows
        )


def build_runs(
    sources: Sources,
    settings: Settings,
    run_dates: Sequence[date],
    *,
    jointly: bool = False,
) -> list[Run]:
    """Build one run per date. Touches are independent of the run date, so all runs share one session table scan.

    Args:
        jointly: also eagerly count and match the touches once for all runs. This is worthwhile for a small
            number of runs with overlapping lookback windows when all of their reports are needed.
    """
    runs = [Run(sources, settings.on(run_date)) for run_date in run_dates]
    days = sorted({day for run in runs for day in run.settings.days})
    if runs:
        span_settings = replace(
            settings,
            run_date=max(run_dates),
            lookback_days=(max(run_dates) - days[0]).days,
        )
        touches = materialize(
            landing_touches(
                sources.sessions.filter(F.col("session_date").isin(days)), span_settings
            )
        )
        for run in runs:
            run.stored_touches = touches.filter(day_in_run("event_date", run.settings))
        if jointly:
            _compute_shared_reports(runs, touches, settings)
    return runs


def _compute_shared_reports(
    runs: Sequence[Run], touches: DataFrame, settings: Settings
) -> None:
    """Set ``winners`` and ``report`` on each run. Daily traffic is identical across runs, so it is counted once."""
    tracked_by_date = {run.settings.run_date: run.tracked for run in runs}
    tasks = (
        lambda: last_touch_by_run(tracked_by_date, touches, settings),
        lambda: materialize(count_traffic(touches)),
    )
    winners_by_date, traffic = run_concurrently(touches.sparkSession, *tasks)
    for run in runs:
        run_traffic = traffic.filter(day_in_run("event_date", run.settings))
        run.winners = winners_by_date[run.settings.run_date]
        run.report = attribution_report(
            run.stored_touches, run.credits, settings.windows, traffic=run_traffic
        )
