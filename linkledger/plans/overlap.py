"""Last-touch attribution for a batch of overlapping runs.

Runs a few days apart share most of their order lines and touches, so visitors are counted and joined once per batch.
Winners are still selected per run, because excluding touches or tracking rows outside its window can change the winner.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.ranking import keep_latest
from linkledger.operators.scratch import run_concurrently, materialize, materialize_all
from linkledger.plans.attribution import last_touch
from linkledger.plans.matching import TARGET_KEY, Matches
from linkledger.plans.orders import TRACKED_COLUMNS
from linkledger.plans.scope import day_in_run
from linkledger.plans.touches import TOUCH_KEY
from linkledger.settings import Settings


def last_touch_by_run(
    tracked_by_run: Mapping[date, DataFrame], touches: DataFrame, settings: Settings
) -> dict[date, DataFrame]:
    """Compute ``last_touch`` for each run date.

    Args:
        tracked_by_run: the tracked order lines for each run date.
        touches: the stored touches covering all of the run windows.
    """
    shared_matches = Matches(
        materialize(_with_run_dates(tracked_by_run)),
        touches.select(*TOUCH_KEY, *TARGET_KEY),
    )
    pairs, *skewed = materialize_all(
        _last_touch_candidates(shared_matches.pairs, settings.lookback_days),
        *(shared_matches.crowded or ()),
    )

    def select_winners(run_date: date) -> DataFrame:
        matches = copy(shared_matches)
        matches.pairs = _filter_by_run_date(pairs, run_date)
        if skewed:
            skewed_lines, skewed_touches = skewed
            matches.crowded = _filter_by_run_date(
                skewed_lines, run_date
            ), skewed_touches.filter(day_in_run("event_date", settings.on(run_date)))
        return last_touch(matches)

    return dict(
        zip(
            tracked_by_run,
            run_concurrently(
                touches.sparkSession,
                *(partial(select_winners, day) for day in tracked_by_run),
            ),
        )
    )


def _with_run_dates(tracked_by_run: Mapping[date, DataFrame]) -> DataFrame:
    """Deduplicate order lines across runs, collecting the ``run_dates`` that each line appears in."""
    all_lines = reduce(
        DataFrame.union,
        (
            lines.withColumn("run_date", F.lit(day))
            for day, lines in tracked_by_run.items()
        ),
    )
    return all_lines.groupBy(*TRACKED_COLUMNS).agg(
        F.expr("sort_array(collect_set(run_date)) AS run_dates")
    )


def _last_touch_candidates(pairs: DataFrame, lookback_days: int) -> DataFrame:
    """Return the last-touch candidate pairs, with the ``run_dates`` that include both the line and the touch.

    Among an order's pairs with the same ``run_dates``, only the latest can win in any of those runs.
    """
    in_lookback = f"datediff(run_date, event_date) BETWEEN 1 AND {lookback_days:d}"
    candidates = pairs.withColumn(
        "run_dates", F.expr(f"filter(run_dates, run_date -> {in_lookback})")
    )
    return keep_latest(candidates, ["order_id", "run_dates"], "touch_time")


def _filter_by_run_date(df: DataFrame, run_date: date) -> DataFrame:
    return df.filter(F.array_contains("run_dates", run_date)).drop("run_dates")
