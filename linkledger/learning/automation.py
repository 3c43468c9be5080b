"""Score visitors for automated traffic to detect bots that stay below the session count threshold.

There are no bot labels, so each signal is a z-score against the visitor population, where higher is more
bot-like. Visitors are weighted equally in the baseline statistics, so a bot cannot skew them through traffic
volume. Humans are often outliers on one signal; the score rises when a visitor is an outlier on several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.operators.scratch import materialize
from linkledger.settings import Settings

# Signals that standardize a metric by its mean and standard deviation across all visitors; higher is more
# bot-like. Each value is (metric expression, observation count column).
_SIGNAL_METRICS = {
    "volume": ("ln(sessions)", "sessions"),
    "depth": ("ln(1 + hit_count / sessions)", "hit_count"),
    "speed": ("-ln(mean_pause + 0.01)", "pauses"),
    "regularity": ("-ln(pause_variation + 0.1)", "pauses"),
    "sleeplessness": ("quiet_hours_share", "sessions"),
    "link_focus": ("landing_share", "hit_count"),
}

# Signals that compare an observed session count with the count expected at the baseline rate.
_ABSENCE_SIGNALS = {"no_carts": "cart_sessions", "no_purchases": "purchase_sessions"}

# Shares and means are null below this sample size. At exactly this size, a z-score is weighted by 0.5.
_MIN_OBSERVATIONS = 8

# Lower and upper z-score bounds between which a signal adds evidence, and the total evidence for a score of 0.5.
_ORDINARY, _EXTREME, _EVEN_ODDS = 1.5, 5.0, 4.0


def automated_traffic_scores(activity: DataFrame, settings: Settings) -> DataFrame:
    """Return each visitor's profile with a ``score`` from 0 to 1, the strongest signal and an ``automated`` flag.

    ``over_session_limit`` flags the visitors that the session count threshold alone would have detected.
    """
    profiles = materialize(_build_visitor_profiles(activity))
    z_scores = _compute_deviations(profiles)
    evidence = sum(
        F.expr(f"least(greatest({name}, {_ORDINARY}), {_EXTREME}) - {_ORDINARY}")
        for name in z_scores
    )
    top_signal = F.greatest(
        *(F.expr(f"struct({name} AS deviation, '{name}' AS name)") for name in z_scores)
    )
    return (
        profiles.withColumns(z_scores)
        .select(
            *profiles.columns,
            F.round(1 / (1 + F.exp(_EVEN_ODDS - evidence)), 6).alias("score"),
            F.when(top_signal["deviation"] > _ORDINARY, top_signal["name"]).alias(
                "top_signal"
            ),
        )
        .selectExpr(
            "*",
            "score >= 0.5 AS automated",
            f"sessions > {settings.bot_sessions} AS over_session_limit",
        )
    )


def _build_visitor_profiles(activity: DataFrame) -> DataFrame:
    """Aggregate by visitor. ``quiet_hours_share`` is the session share of their least active quarter of the day."""

    def null_if_too_few(count_expr: str) -> str:
        return f"IF({count_expr} >= {_MIN_OBSERVATIONS}, {count_expr}, NULL)"

    quarter_counts = ", ".join(
        f"count_if(pmod(visit_start_time, 86400) DIV 21600 = {quarter})"
        for quarter in range(4)
    )
    pause_count = null_if_too_few("sum(pauses)")
    mean_pause = f"sum(seconds) / {pause_count}"
    variance = f"abs(sum(squared_pauses) / {pause_count} - pow({mean_pause}, 2))"
    return activity.groupBy(F.expr("full_visitor_id AS visitor_id")).agg(
        F.expr("count(*) AS sessions"),
        F.expr("sum(hit_count) AS hit_count"),
        F.expr("count_if(cart_events + checkouts > 0) AS cart_sessions"),
        F.expr("count_if(purchased) AS purchase_sessions"),
        F.expr("sum(pauses) AS pauses"),
        F.expr(f"round({mean_pause}, 6) AS mean_pause"),
        F.expr(
            f"round(sqrt({variance}) / greatest({mean_pause}, 0.001), 6) AS pause_variation"
        ),
        F.expr(
            f"least({quarter_counts}) / {null_if_too_few('count(*)')} AS quiet_hours_share"
        ),
        F.expr(
            f"sum(landing_clicks) / {null_if_too_few('sum(hit_count)')} AS landing_share"
        ),
    )


def _compute_deviations(profiles: DataFrame) -> dict[str, Column]:
    baselines = profiles.selectExpr(
        *(
            f"array(avg({metric}), stddev({metric})) AS {name}"
            for name, (metric, _) in _SIGNAL_METRICS.items()
        ),
        *(
            f"avg({count_column} / sessions) AS {name}"
            for name, count_column in _ABSENCE_SIGNALS.items()
        ),
    ).first()
    z_scores = {}
    for name, (metric, sample_size) in _SIGNAL_METRICS.items():
        mean, stddev = (F.lit(value or 0.0) for value in baselines[name])
        shrinkage_factor = F.expr(
            f"{sample_size} / ({sample_size} + {_MIN_OBSERVATIONS})"
        )
        z_scores[name] = shrinkage_factor * F.try_divide(
            F.expr(metric) - mean, F.round(stddev, 9)
        )
    for name, count_column in _ABSENCE_SIGNALS.items():
        rate = baselines[name] or 0.0
        expected = F.col("sessions") * rate
        z_scores[name] = F.try_divide(
            expected - F.col(count_column), F.sqrt(expected * (1 - rate))
        )
    return z_scores
