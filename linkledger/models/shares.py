"""Split each order's credit across its touches and aggregate the credit per link.

Skewed visitors have too many order-touch pairs to enumerate, so they use two passes over the timeline instead.
The first aggregates the touches in each order's lookback window, which determines the order's credit rates.
The second sums the rates of the orders in each touch's lookahead window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros
from linkledger.models.rules import HALF_LIFE, AttributionModel
from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize
from linkledger.operators.timeline import validate_decay, rolling_totals
from linkledger.plans.matching import Matches
from linkledger.plans.touches import LINK_KEY

# Measures that summarise a group of touches. Each endpoint is a struct of a timestamp and its touch count.
_GROUP_MEASURES = {"count": "sum", "weight": "sum", "earliest": "min", "latest": "max"}
_ENDPOINT_EXPRS = (
    "struct(touch_time, count) AS earliest",
    "struct(touch_time, count) AS latest",
)

_ORDER_AGGREGATES = {
    "touches": "sum(count)",
    "recency": "sum(weight)",
    "first_time": "min(earliest.touch_time)",
    "last_time": "max(latest.touch_time)",
}
_ORDER_TIE_COUNTS = {
    "first_ties": "sum(IF(earliest.touch_time = first_time, earliest.count, 0))",
    "last_ties": "sum(IF(latest.touch_time = last_time, latest.count, 0))",
}

# Per-touch multiplier for each of a model's rates.
_RATE_MULTIPLIERS = {
    "every": "1",
    "recent": "weight",
    "first": "int(touch_time = first_time)",
    "last": "int(touch_time = last_time)",
}


def compute_link_credits(
    matches: Matches,
    order_values: DataFrame,
    models: Mapping[str, AttributionModel],
    lookback_micros: int,
) -> DataFrame:
    """Return one row per credited link, with a total credit column for each of ``models``.

    Args:
        order_values: each order's ``value_usd``.
        lookback_micros: a touch is eligible if it precedes the order by less than this many microseconds.
    """
    has_decay = any(model.recent for model in models.values())
    if has_decay:
        validate_decay(lookback_micros, HALF_LIFE)
    touch_groups = (
        matches.order_touches()
        .withColumns(
            {
                "age": to_micros("track_time") - to_micros("touch_time"),
                "count": F.expr("1L"),
            }
        )
        .filter(f"age < {lookback_micros}")
        .selectExpr("*", f"pow(0.5, age / {HALF_LIFE}) AS weight", *_ENDPOINT_EXPRS)
    )
    if matches.crowded:
        touch_groups = touch_groups.unionByName(
            _aggregate_lookback(matches, lookback_micros, has_decay),
            allowMissingColumns=True,
        )
    order_window = Window.partitionBy("order_id")
    for aggregates in (_ORDER_AGGREGATES, _ORDER_TIE_COUNTS):
        touch_groups = touch_groups.withColumns(
            {name: F.expr(expr).over(order_window) for name, expr in aggregates.items()}
        )
    enriched = touch_groups.join(
        order_values.select("order_id", "value_usd"), "order_id"
    ).selectExpr(
        *(
            "order_id",
            "track_time",
            "value_usd",
            *matches.keys,
            *_ORDER_AGGREGATES,
            *_ORDER_TIE_COUNTS,
        ),
        *("event_label", "touch_time", "weight"),
    )
    if matches.crowded:
        enriched = materialize(enriched)
    touch_credits = _credit_unskewed_touches(
        enriched.filter("event_label IS NOT NULL"), models
    )
    if matches.crowded:
        skewed_orders = (
            enriched.filter("event_label IS NULL")
            .drop("event_label", "touch_time", "weight")
            .distinct()
        )
        if any(model.every or model.recent for model in models.values()):
            touch_credits = touch_credits.union(
                _credit_skewed_touches(skewed_orders, matches, models, lookback_micros)
            )
        if any(model.first or model.last for model in models.values()):
            touch_credits = touch_credits.union(
                _credit_skewed_endpoints(skewed_orders, matches, models)
            )
    return touch_credits.groupBy(*LINK_KEY).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in models)
    )


def _credit_unskewed_touches(
    touches: DataFrame, models: Mapping[str, AttributionModel]
) -> DataFrame:
    rate_names = sorted(
        {rate_name for model in models.values() for rate_name in model.rates}
    )
    credit_exprs = {
        name: " + ".join(
            f"({rate}) * {_RATE_MULTIPLIERS[rate_name]}"
            for rate_name, rate in model.rates.items()
        )
        for name, model in models.items()
    }
    eligible_touches = touches.filter(
        " OR ".join(f"{_RATE_MULTIPLIERS[rate_name]} > 0" for rate_name in rate_names)
    )
    return eligible_touches.selectExpr(
        *LINK_KEY, *(f"{expr} AS {name}" for name, expr in credit_exprs.items())
    )


def _aggregate_lookback(
    matches: Matches, lookback_micros: int, has_decay: bool
) -> DataFrame:
    touch_counts = (
        matches.crowded_touches().groupBy(*matches.keys, "touch_time").count()
    )
    return rolling_totals(
        matches.crowded_orders().withColumn("position", to_micros("track_time")),
        touch_counts.selectExpr(
            "*", "double(count) AS weight", *_ENDPOINT_EXPRS
        ).withColumn("position", to_micros("touch_time")),
        matches.keys,
        _GROUP_MEASURES,
        lookback_micros,
        {"weight": HALF_LIFE} if has_decay else None,
    )


def _credit_skewed_touches(
    orders: DataFrame,
    matches: Matches,
    models: Mapping[str, AttributionModel],
    lookback_micros: int,
) -> DataFrame:
    flat_rates = {
        f"{name}_flat": model.every for name, model in models.items() if model.every
    }
    decay_rates = {
        f"{name}_fading": model.recent for name, model in models.items() if model.recent
    }
    rates = {name: F.expr(rate) for name, rate in (flat_rates | decay_rates).items()}
    touches = matches.crowded_touches().withColumn("position", -to_micros("touch_time"))
    touch_credits = rolling_totals(
        touches.select(*matches.keys, "event_label", "position"),
        orders.withColumns({"position": -to_micros("track_time"), **rates}),
        matches.keys,
        dict.fromkeys(rates, "sum"),
        lookback_micros,
        dict.fromkeys(decay_rates, HALF_LIFE),
    )
    rate_cols = {
        name: [
            column for column in (f"{name}_flat", f"{name}_fading") if column in rates
        ]
        for name in models
    }
    return touch_credits.selectExpr(
        *LINK_KEY,
        *(f"{' + '.join(['0D', *rate_cols[name]])} AS {name}" for name in models),
    )


def _credit_skewed_endpoints(
    orders: DataFrame, matches: Matches, models: Mapping[str, AttributionModel]
) -> DataFrame:
    endpoint_rates = {
        "first_time": [model.first for model in models.values()],
        "last_time": [model.last for model in models.values()],
    }
    stack_rows = [
        ", ".join([time_col, *(f"double({rate or 0})" for rate in rates)])
        for time_col, rates in endpoint_rates.items()
        if any(rates)
    ]
    join_keys = [*matches.keys, "touch_time"]
    endpoint_credits = (
        orders.selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (touch_time, {', '.join(models)})",
        )
        .groupBy(*join_keys)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in models))
    )
    return skew_join(matches.crowded_touches(), endpoint_credits, join_keys).select(
        *LINK_KEY, *models
    )
