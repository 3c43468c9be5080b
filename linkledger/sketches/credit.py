"""Approximate metrics for credited orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.clock import millis_between
from linkledger.operators.joins import null_safe_join
from linkledger.operators.scratch import materialize
from linkledger.plans.report import (
    DISTINCT_COUNT_COLUMNS,
    REPORT_KEY,
    UNPRICED_TOUCH,
    combine_traffic_and_sales,
)
from linkledger.sketches.audience import HLL_BITS

LAG_PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_attribution_report(
    touches: DataFrame, credits: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Build the report with exact GMV and approximate distinct counts, shuffling sketches instead of IDs."""

    def approx_distinct(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {HLL_BITS}))"

    credits = materialize(credits)
    traffic = touches.groupBy(*REPORT_KEY).agg(
        F.expr(f"{approx_distinct('session_id')} AS total_events"),
        F.expr("count(*) AS touches"),
    )
    measures = []
    for hours in windows:
        for name, column in DISTINCT_COUNT_COLUMNS.items():
            measures.append(
                f"{approx_distinct(f'IF(hours <= {hours}, {column}, NULL)')} AS total_{name}_{hours}"
            )
        measures.append(f"sum(IF(hours <= {hours}, value_usd, 0)) AS tgmv_{hours}")
    sales = credits.groupBy(*REPORT_KEY).agg(*map(F.expr, measures))
    # Compute the only exact distinct count separately to avoid shuffling every sketch a second time.
    unpriced = credits.filter("value_usd IS NULL").groupBy(*REPORT_KEY)
    unpriced = unpriced.agg(
        F.expr(f"count(DISTINCT {UNPRICED_TOUCH}) AS unpriced_touches")
    )
    return combine_traffic_and_sales(
        traffic,
        null_safe_join(sales, unpriced, REPORT_KEY, "left"),
        windows,
        REPORT_KEY,
    )


def lag_quantiles(winners: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from last touch to purchase, in milliseconds, per site and link kind."""
    lags = winners.select(
        "order_id",
        "site",
        "kind",
        millis_between("touch_time", "track_time").alias("lag"),
    )
    quantiles = [percentile / 100 for percentile in LAG_PERCENTILES]
    summary = (
        lags.distinct()
        .groupBy("site", "kind")
        .agg(
            F.expr("count(*) AS observations"),
            F.percentile_approx("lag", quantiles, _QUANTILE_ACCURACY).alias("lags"),
        )
    )
    columns = [
        f"lags[{index}] AS p{percentile}_ms"
        for index, percentile in enumerate(LAG_PERCENTILES)
    ]
    return summary.selectExpr("site", "kind", "observations", *columns)
