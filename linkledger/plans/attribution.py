"""Last-touch attribution: select each order's winning touch and compute its credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros, hours_between
from linkledger.operators.joins import skew_join
from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import materialize
from linkledger.operators.timeline import cumulative_totals
from linkledger.plans.matching import Matches
from linkledger.plans.touches import TOUCH_KEY
from linkledger.settings import Settings

LAST_TOUCH_COLUMNS = [
    *TOUCH_KEY,
    *("kind", "target_id", "order_id", "transaction_id", "buyer_id", "item_key"),
    *("track_session_id", "track_time", "checkout_type", "value_usd", "hours"),
]

CREDIT_COLUMNS = [
    "order_id",
    "transaction_id",
    "buyer_id",
    "item_key",
    "hours",
    "value_usd",
]

# Tie-breaker columns, used when an order must be attributed to a single touch.
_TOUCH_TIE_BREAK = [
    "event_label",
    "platform",
    "site",
    "event_date",
    "session_id",
    "visitor_id",
]
_TIE_BREAK = [*_TOUCH_TIE_BREAK, "transaction_id", "track_session_id"]


def last_touch(matches: Matches) -> DataFrame:
    """Return each order's latest matching touch regardless of age, keeping tied touches and tracking rows."""
    return matches.latest().selectExpr(*LAST_TOUCH_COLUMNS)


def filter_creditable_winners(
    winners: DataFrame, horizon: int | None = None
) -> DataFrame:
    """Return the winning touches eligible for credit, optionally limited to ``horizon`` hours.

    A touch with a null platform can win an order and block all other touches, but receives no credit.
    """
    eligible = winners.filter("platform IS NOT NULL")
    return eligible if horizon is None else eligible.filter(f"hours <= {horizon:d}")


def credited_touches(touches: DataFrame, winners: DataFrame) -> DataFrame:
    """Return one row per touch and credited order line. Uncredited touches get a null order and zero value.

    Uses a union because an outer join could not split the skewed partition of a touch with many orders.
    """
    credited = materialize(
        filter_creditable_winners(winners).selectExpr(*TOUCH_KEY, *CREDIT_COLUMNS)
    )
    uncredited = skew_join(
        touches, credited.select(*TOUCH_KEY).distinct(), TOUCH_KEY, "left_anti"
    )
    return credited.unionByName(
        uncredited.selectExpr(*TOUCH_KEY, "0 AS value_usd"), allowMissingColumns=True
    )


def single_credit_orders(
    winners: DataFrame, order_totals: DataFrame, horizon: int
) -> DataFrame:
    """Return each order credited in the report, with exactly one winning touch and its deduplicated value."""
    selected = keep_first(
        filter_creditable_winners(winners, horizon),
        ["order_id"],
        [F.asc_nulls_last(name) for name in _TIE_BREAK],
    )
    # Every winner has an order total. A left join lets Spark eliminate the join when the value is unused.
    with_values = selected.drop("value_usd").join(
        order_totals.select("order_id", "value_usd"), "order_id", "left"
    )
    return with_values.selectExpr(
        "order_id",
        *TOUCH_KEY,
        *(
            "kind",
            "target_id",
            "transaction_id",
            "track_session_id",
            "hours",
            "value_usd",
        ),
    )


def single_credit_lines(
    winners: DataFrame, order_totals: DataFrame, horizon: int
) -> DataFrame:
    """Return the rows of one winning touch per order. The first gets the deduplicated order value, the rest 0."""
    window = Window.partitionBy("order_id").orderBy(*_TOUCH_TIE_BREAK)
    selected = (
        filter_creditable_winners(winners, horizon)
        .withColumns(
            {"place": F.rank().over(window), "line": F.row_number().over(window)}
        )
        .filter("place = 1")
    )
    with_values = selected.drop("value_usd").join(
        order_totals.select("order_id", "value_usd"), "order_id"
    )
    return with_values.withColumn(
        "value_usd", F.expr("IF(line = 1, value_usd, 0)")
    ).select(*winners.columns)


def order_touch_matches(
    tracked: DataFrame, matches: Matches, settings: Settings
) -> DataFrame:
    """Count each tracked order's matching touches, overall and within the horizon, with first and last touch times."""
    within_horizon = (
        hours_between("touch_time", "track_time") <= settings.horizon
    ).cast("int")
    partial_counts = (
        matches.order_touches()
        .withColumn("recent", within_horizon)
        .selectExpr(
            "order_id",
            "1 AS seen",
            "recent",
            "touch_time AS earliest",
            "touch_time AS latest",
        )
    )
    if matches.crowded:
        partial_counts = partial_counts.unionByName(
            _count_skewed_touches(matches, settings.horizon_micros)
        )
    return (
        partial_counts.unionByName(
            tracked.select("order_id", "track_time"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.expr("max(track_time) AS track_time"),
            F.expr("coalesce(sum(seen), 0) AS touches"),
            F.expr(f"coalesce(sum(recent), 0) AS touches_{settings.horizon}"),
            F.expr("min(earliest) AS first_touch_time"),
            F.expr("max(latest) AS last_touch_time"),
        )
    )


def _count_skewed_touches(matches: Matches, horizon_micros: int) -> DataFrame:
    """Return partial touch counts for skewed visitors' orders.

    The recent count is the running count at purchase time minus the running count ``horizon_micros`` earlier.
    """
    probes = matches.crowded_orders().selectExpr(
        "*", f"explode(array(0, {horizon_micros})) AS back"
    )
    events = matches.crowded_touches().selectExpr(
        "*", "1L AS seen", "touch_time AS earliest", "touch_time AS latest"
    )
    running_counts = cumulative_totals(
        probes.withColumn("position", to_micros("track_time") - F.col("back")),
        events.withColumn("position", to_micros("touch_time")),
        matches.keys,
        {"seen": "sum", "earliest": "min", "latest": "max"},
    )
    return running_counts.selectExpr(
        "order_id",
        "IF(back = 0, seen, 0) AS seen",
        "IF(back = 0, seen, -seen) AS recent",
        "earliest",
        "latest",
    )
