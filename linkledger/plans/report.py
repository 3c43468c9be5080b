"""Attribution report: sales credited to each link by platform, site and day, for each attribution window.

Touches and credits are aggregated separately and joined at the report grain, which keeps the many
non-converting touches out of any row-level join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import null_safe_join

REPORT_KEY = ["event_label", "platform", "site", "event_date"]

# Maps each per-window distinct count metric to the column it counts.
DISTINCT_COUNT_COLUMNS = {
    "transactions": "transaction_id",
    "buyers": "buyer_id",
    "items": "item_key",
}

# For a credit with a null value, identifies its touch within the report row.
UNPRICED_TOUCH = "IF(value_usd IS NULL, concat_ws(' ', touch_time, length(visitor_id), session_id), NULL)"


def attribution_report(
    touches: DataFrame,
    credits: DataFrame,
    windows: Sequence[int],
    keys: Sequence[str] = REPORT_KEY,
    *,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Aggregate sessions per group, plus distinct transactions, buyers, items and attributed value per window.

    Args:
        credits: the creditable last touches among ``touches``, regardless of time to purchase.
        traffic: the precomputed result of ``count_traffic`` for ``touches``, if available.
    """
    if traffic is None:
        traffic = count_traffic(touches, keys)
    return combine_traffic_and_sales(
        traffic, _aggregate_sales(credits, windows, keys), windows, keys
    )


def count_traffic(touches: DataFrame, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Count touches and distinct sessions per group."""
    return touches.groupBy(*keys).agg(
        F.expr("count(DISTINCT session_id) AS total_events"),
        F.expr("count(*) AS touches"),
    )


def combine_traffic_and_sales(
    traffic: DataFrame, sales: DataFrame, windows: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Left join traffic to sales. GMV is null only if every touch in the row is credited and no credit has a value."""
    columns = ["total_events"]
    for hours in windows:
        columns += [
            f"coalesce(total_{name}_{hours}, 0) AS total_{name}_{hours}"
            for name in DISTINCT_COUNT_COLUMNS
        ]
        columns += [
            f"coalesce(tgmv_{hours}, IF(unpriced_touches = touches, NULL, 0)) AS tgmv_{hours}"
        ]
    return null_safe_join(traffic, sales, keys, "left").selectExpr(*keys, *columns)


def _aggregate_sales(
    credits: DataFrame, windows: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Compute each window's measures and the ``unpriced_touches`` count per group.

    Uses a two-stage aggregation because Spark would otherwise expand each row once per distinct count. Windows
    are nested, so an ID falls in a window if its minimum lag does: the first stage takes the minimum hours per
    ID, and the second only counts. Grouping by ID also reduces skew from hot links.
    """
    within_horizon = f"hours <= {max(windows)}"
    window_cases = " ".join(
        f"WHEN hours <= {hours} THEN '{hours}'" for hours in sorted(windows)
    )
    id_exprs = {
        **{
            name: f"IF({within_horizon}, CAST({column} AS STRING), NULL)"
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        },
        "unpriced": UNPRICED_TOUCH,
        "tgmv": f"CASE {window_cases} ELSE 'outside' END",
    }
    stack_args = ", ".join(f"'{measure}', {expr}" for measure, expr in id_exprs.items())
    per_id = (
        credits.selectExpr(
            "*", f"stack({len(id_exprs)}, {stack_args}) AS (measure, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy(*keys, "measure", "id")
        .agg(
            F.expr("min(hours) AS hours"),
            F.expr("sum(value_usd) FILTER (WHERE measure = 'tgmv') AS value"),
        )
    )
    measures = ["count_if(measure = 'unpriced') AS unpriced_touches"]
    for hours in windows:
        measures += [
            f"count_if(hours <= {hours} AND measure = '{name}') AS total_{name}_{hours}"
            for name in DISTINCT_COUNT_COLUMNS
        ]
        measures += [
            f"sum(IF(hours <= {hours}, value, 0)) FILTER (WHERE measure = 'tgmv') AS tgmv_{hours}"
        ]
    return per_id.groupBy(*keys).agg(*map(F.expr, measures))
