"""Split each visitor's touches into journeys and find the top conversion paths.

A single crawler journey can contain a large share of all touches. Journeys are therefore kept as one row per
touch or step, and paths are collected into arrays only when the output requires it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.clock import hour_start, to_micros
from linkledger.functions.numbers import safe_divide
from linkledger.operators.crowding import split_skewed_keys
from linkledger.operators.ranking import keep_top
from linkledger.operators.scratch import materialize
from linkledger.operators.timeline import aggregate_preceding, cumulative_totals
from linkledger.plans.touches import VISITOR_KEY

# purchase_time is null for a journey that has not converted yet.
JOURNEY_KEY = [*VISITOR_KEY, "purchase_time"]


def journey_touches(tracked_orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each timestamped touch with the ``purchase_time`` of the visitor's first purchase at or after it."""
    return _apply_with_skew_handling(_assign_purchase_time, tracked_orders, touches)


def journey_steps(tracked_orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Keep the last of consecutive same-label touches in a journey and add ``next_label`` (null on the final step)."""
    return _apply_with_skew_handling(_collapse_label_runs, tracked_orders, touches)


def visitor_journeys(tracked_orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Return one row per journey with its label path, numbered chronologically per visitor and site."""

    def build_numbered_journeys(
        purchases: DataFrame, clicks: DataFrame, crowded: bool
    ) -> DataFrame:
        journeys = _aggregate_paths(
            (_flag_run_ends if crowded else _assign_purchase_time)(
                purchases, clicks, crowded
            ),
            JOURNEY_KEY,
            crowded,
        )
        return _with_row_number(journeys, VISITOR_KEY, ["start_time"], crowded)

    return _apply_with_skew_handling(
        build_numbered_journeys, tracked_orders, touches
    ).selectExpr(
        *VISITOR_KEY,
        "CAST(number AS INT) AS journey_number",
        *("path", "touches", "start_time", "purchase_time"),
        "purchase_time IS NOT NULL AS converted",
    )


def top_journey_paths(
    tracked_orders: DataFrame, touches: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each site's top paths, ranked by most conversions, then fewest journeys, then label order.

    Journeys are grouped by a 128-bit hash of their numbered steps. Label arrays are built only for paths that
    can rank within ``limit``, each from one representative journey.
    """

    def build_numbered_steps(
        purchases: DataFrame, clicks: DataFrame, crowded: bool
    ) -> DataFrame:
        return _with_row_number(
            _collapse_label_runs(purchases, clicks, crowded),
            JOURNEY_KEY,
            ["touch_time", "event_label"],
            crowded,
        )

    steps = materialize(
        _apply_with_skew_handling(build_numbered_steps, tracked_orders, touches).drop(
            "next_label"
        )
    )
    path_stats = materialize(
        steps.groupBy(*JOURNEY_KEY)
        .agg(
            *(
                F.expr(
                    f"bit_xor(xxhash64({seed}, number, event_label)) AS digest_{seed}"
                )
                for seed in (0, 1)
            )
        )
        .groupBy("site", "digest_0", "digest_1")
        .agg(
            F.expr("count(*) AS journeys"),
            F.expr("count(purchase_time) AS conversions"),
            F.expr("max(struct(purchase_time, visitor_id)) AS example"),
        )
        .filter("conversions > 0")
        .selectExpr(
            "site",
            "journeys",
            "conversions",
            "example.*",
            "(-conversions, journeys) AS standing",
        )
    )
    top_path_stats = keep_top(path_stats, ["site"], ["standing"], limit, "place")
    cutoffs = top_path_stats.groupBy("site").agg(F.expr("max(standing) AS cutoff"))
    candidates = path_stats.join(cutoffs, "site").filter("standing <= cutoff")
    candidate_steps = steps.join(candidates, JOURNEY_KEY).withColumn(
        "ends_run", F.lit(True)
    )
    paths = _aggregate_paths(
        candidate_steps, [*JOURNEY_KEY, "journeys", "conversions", "standing"]
    )
    return keep_top(paths, ["site"], ["standing", "path"], limit, "path_rank").select(
        *("site", "path_rank", "path", "journeys", "conversions"),
        safe_divide("conversions", "journeys").alias("conversion_rate"),
    )


def _apply_with_skew_handling(
    transform: Callable[[DataFrame, DataFrame, bool], DataFrame],
    tracked_orders: DataFrame,
    touches: DataFrame,
) -> DataFrame:
    """Apply ``transform`` to purchases and clicks in reverse time order, handling skewed visitor keys separately."""
    purchases = tracked_orders.selectExpr(
        *VISITOR_KEY, "track_time AS purchase_time"
    ).dropna()
    clicks = touches.filter("touch_time IS NOT NULL").select(
        *VISITOR_KEY, "touch_time", "event_label", "kind"
    )
    non_skewed, skewed = split_skewed_keys(
        purchases.withColumn("position", -to_micros("purchase_time")),
        clicks.withColumn("position", -to_micros("touch_time")),
        VISITOR_KEY,
    )
    result = transform(*non_skewed, False)
    return result.unionByName(transform(*skewed, True)) if skewed else result


def _assign_purchase_time(
    purchases: DataFrame, clicks: DataFrame, crowded: bool
) -> DataFrame:
    return cumulative_totals(
        clicks, purchases, VISITOR_KEY, {"purchase_time": "min"}, crowded=crowded
    ).drop("position")


def _collapse_label_runs(
    purchases: DataFrame, clicks: DataFrame, crowded: bool
) -> DataFrame:
    return (
        _flag_run_ends(purchases, clicks, crowded).filter("ends_run").drop("ends_run")
    )


def _flag_run_ends(purchases: DataFrame, clicks: DataFrame, crowded: bool) -> DataFrame:
    """Assign each click to a journey, add its ``next_label``, and set ``ends_run`` where that differs from its own."""
    clicks = clicks.selectExpr(
        "*", "struct(touch_time, event_label) AS next", "true AS is_click"
    )
    clicks_with_next = aggregate_preceding(
        clicks.unionByName(
            purchases.selectExpr("*", "false AS is_click"), allowMissingColumns=True
        ),
        VISITOR_KEY,
        {"purchase_time": "min", "next": "min"},
        then_by=["is_click", F.desc("event_label")],
        keep="is_click",
        crowded=crowded,
    )
    next_label_expr = (
        "IF(next.touch_time > purchase_time, NULL, next.event_label) AS next_label"
    )
    steps = clicks_with_next.selectExpr(
        *JOURNEY_KEY, "touch_time", "event_label", next_label_expr
    )
    return steps.withColumn(
        "ends_run", F.expr("next_label IS DISTINCT FROM event_label")
    )


def _with_row_number(
    df: DataFrame, keys: list[str], order_by: list[str], crowded: bool
) -> DataFrame:
    """Add a 1-based row ``number`` within each key. The first ``order_by`` column must be a timestamp."""
    df = materialize(df) if crowded else df
    unit_counts = df.withColumns(
        {"position": to_micros(order_by[0]), "number": F.expr("1L")}
    )
    preceding_counts = aggregate_preceding(
        unit_counts, keys, {"number": "sum"}, then_by=order_by[1:], crowded=crowded
    )
    return preceding_counts.withColumn(
        "number", F.expr("coalesce(number, 0) + 1")
    ).drop("position")


def _aggregate_paths(
    touches: DataFrame, keys: list[str], crowded: bool = True
) -> DataFrame:
    """Aggregate each journey into its ``path``, ``touches`` count and ``start_time``.

    For skewed visitor keys (``crowded``), all touches are counted but only those flagged ``ends_run`` are collected.
    They are sorted in hourly buckets, so the final task for a long journey only has to concatenate path segments.
    """
    group_keys = [*keys, hour_start("touch_time")] if crowded else keys
    collect_expr = f"collect_list((touch_time, event_label)) FILTER (WHERE {'ends_run' if crowded else 'true'})"
    journeys = touches.groupBy(*group_keys).agg(
        F.expr(f"sort_array({collect_expr}).event_label AS labels"),
        F.expr("count(*) AS touches"),
        F.expr("min(touch_time) AS start_time"),
    )
    if crowded:
        journeys = journeys.groupBy(*keys).agg(
            F.expr(
                "flatten(sort_array(collect_list((start_time, labels))).labels) AS labels"
            ),
            F.expr("sum(touches) AS touches"),
            F.expr("min(start_time) AS start_time"),
        )
    path_expr = "filter(labels, (label, place) -> label IS DISTINCT FROM get(labels, place - 1)) AS path"
    return journeys.selectExpr(*keys, path_expr, "touches", "start_time")
